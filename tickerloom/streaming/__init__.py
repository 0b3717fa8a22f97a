"""Tables maintained incrementally from streaming feeds.

Each `start_*_stream` or `follow_*` function starts a query from any streaming DataFrame with the
feed's schema, and requires its own output directory. Each `stream_*` job in `replays` runs one of
them as a backfill from a stored table.

Corrections are applied no matter how late they arrive, so there are no watermarks. State with one
row per key is kept in Spark's state store; history is kept in Parquet tables, to which each batch
appends only its changes. Updates are idempotent, so restarting from the checkpoint neither loses
nor duplicates data.
"""
