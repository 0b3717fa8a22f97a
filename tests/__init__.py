"""Test suite for tickerloom."""
