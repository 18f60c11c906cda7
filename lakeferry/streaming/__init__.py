"""Structured Streaming jobs: each micro-batch is handled with the batch
operators inside ``foreachBatch``, with its effects keyed by batch id so that
a replayed batch after a restart changes nothing."""
