"""Structured Streaming jobs that update tables incrementally as files arrive.

A posting may arrive weeks after its business date and must still be counted, so no job uses a watermark.
State is stored in warehouse tables, and each batch is applied to each table exactly once.
"""
