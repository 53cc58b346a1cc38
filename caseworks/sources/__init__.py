"""Typed readers of the case tables, decoders of raw request logs, and sinks."""
