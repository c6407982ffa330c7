"""Structured Streaming jobs over the message log: ingest, enrich and running aggregates.

Every job reads its topic from the earliest offset, keeps offsets (and state)
in a checkpoint folder and writes exactly once: file sinks commit through
their metadata log, and ``foreachBatch`` writers replace the batch's own
partition, so a replayed micro-batch overwrites rather than duplicates.
"""
