"""Structured Streaming versions of the continuous jobs.

Each job reads a folder of Parquet files as a stream, checkpoints its
progress under its output folder, and writes every micro-batch to a folder
named after the batch id, so a batch that is retried after a failure
replaces only its own output.
"""
