"""Structured Streaming versions of the ingestion and the rollups.

Each job is checkpointed, so a restart resumes from the last committed
micro-batch: no input row is lost or counted twice. Sinks only ever add
files or write new table versions; nothing is deleted in place.
"""
