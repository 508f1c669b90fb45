"""Shaping and analysing JSON activity logs with Spark, in batch and streaming."""
