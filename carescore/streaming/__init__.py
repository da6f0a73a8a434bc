"""Structured Streaming jobs: cleaning calls, running totals and re-scoring as rows arrive.

Every stream keeps its progress in a checkpoint folder, so stopping and
restarting resumes where it stopped without losing or repeating a row.
Sinks are written per micro-batch with dynamic partition overwrite keyed by
the batch id, so a batch replayed after a failure replaces its own output.
"""
