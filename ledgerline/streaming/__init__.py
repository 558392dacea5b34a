"""Structured Streaming jobs: CSV drop folder, latest row per id and the burn report.

Each job reads an append-only source with ``readStream``, keeps its progress in a
checkpoint, and writes every micro-batch through ``foreachBatch`` into ``Warehouse``
tables tagged with the batch id. A batch replayed after a restart finds its writes
already committed and skips them, so the sinks see each batch exactly once.
"""
