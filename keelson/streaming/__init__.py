"""Structured Streaming jobs: snapshot files, delete-key files and raw feeds as streams.

Each stream hands every micro-batch to ``foreachBatch``, where the batch
jobs of :mod:`keelson.plans` do the work.  Sinks are idempotent per batch id,
so a batch replayed after a restart (Spark's checkpoint guarantees every
batch is delivered, possibly twice) changes nothing the second time.
"""
