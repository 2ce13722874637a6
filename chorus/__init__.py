"""chorus: comment analytics on Spark.

Ingest forum comments from CSV files or a landed stream, detect each
comment's language, classify its sentiment, extract its key phrases
(RAKE) and report counts per language, per sentiment class and the most
frequent keywords, in batch or as Structured Streaming jobs.

Every operator is a plain ``DataFrame -> DataFrame`` function so that
jobs chain with ``df.transform`` and Catalyst plans them whole.
"""

__all__ = ["schemas", "session"]
