"""Readers and writers: parquet tables, CSV folders, Avro, label text, streams."""
