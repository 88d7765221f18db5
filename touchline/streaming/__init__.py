"""Restartable Structured Streaming ingestion of landed match documents.

Each stream reads a file source of match documents (Parquet or JSON) and
hands every micro-batch to a ``foreachBatch`` writer.  The writers are
idempotent -- a replayed batch skips keys it already stored -- so together
with the stream's checkpoint a restart resumes without loss or duplication.
"""
