"""Idempotent incremental loads: each appends only the rows missing from its target table."""
