"""Structured Streaming jobs: subscribe, publish, enrich, dedupe, join and report.

Streams are folders of files read with ``readStream`` and a declared
schema. Per-record enrichment that needs windows or joins within a
comment runs the batch operators in ``foreachBatch``; every batch is
written under its batch id so that a replay after a failure overwrites
rather than duplicates. State that spans batches (seen ids, running
counts, latest labels) uses Spark's stateful operators.
"""
