"""Structured Streaming jobs: the batch transforms run over topics read as streams.

Sinks are written from ``foreachBatch`` so that each micro-batch is
idempotent by its batch id: a batch replayed after a failure overwrites what
it wrote before and never adds a second copy.  Progress lives in the query's
checkpoint, so a stopped job resumes where it stopped.
"""
