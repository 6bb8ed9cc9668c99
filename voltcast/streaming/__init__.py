"""Structured Streaming jobs: demand totals, monitoring counters and scoring.

Every job reads its table as a file stream, keeps progress in a checkpoint,
and writes each micro-batch to a folder named by the batch id, replacing it
if the batch is replayed, so a restart neither loses nor repeats rows.
"""
