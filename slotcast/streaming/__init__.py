"""Streaming jobs that incrementally update stored tables as files arrive.

Each call processes all data that has arrived since the last call with the same output folder, then
returns the table. No job sets a watermark, so late records are never dropped.

As a result, state can never be evicted. Spark's state store holds state per patient or per changed
appointment. Per-record state, such as the keys used for deduplication, is unbounded and is kept in
stored tables.
"""
