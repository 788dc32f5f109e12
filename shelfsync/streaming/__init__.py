"""Structured Streaming versions of the ingest, backfill, validation, marking and gap jobs.

Every stream keeps its progress in a checkpoint folder, so a stopped stream resumes where its
last committed micro-batch ended. Outputs are exactly once either through Spark's file sink
(which commits files through its metadata log) or, for ``foreachBatch`` sinks, through one
committed part per batch id: a replayed batch whose part is complete writes nothing, and readers
read complete parts only.
"""
