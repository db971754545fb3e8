"""Structured Streaming jobs that incrementally update stored tables.

Each job is a class that manages its own folder. Its ``writer`` takes streaming DataFrames from any source and
returns a ``DataStreamWriter`` that checkpoints to that folder; the caller sets the trigger. Every
micro-batch is idempotent, so a restart neither loses nor duplicates rows.
"""
