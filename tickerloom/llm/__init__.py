"""Text corpus preprocessing for language-model training.

Operators are DataFrame transformations, and `queries` applies each to a directory of tables.
They select their input columns explicitly, so extra columns never collide with internal ones.
"""
