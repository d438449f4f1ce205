"""Incremental jobs: silver streams, change-feed merges, stateful aggregates.

Every job processes what is available and stops (``availableNow``), keeps its
progress in a checkpoint, and writes each micro-batch so that replaying the
batch after a failure produces the same files again.
"""
