"""Structured Streaming jobs: trip rows, rider files and billed rentals as they arrive.

Every job reads a landing folder with a file stream source and keeps its progress in a
checkpoint folder, so a restart resumes from the last committed micro-batch. Outputs are
written per micro-batch into ``batch_id=<n>`` partitions, overwritten on replay, so a batch
that is run again after a failure replaces its own earlier attempt instead of adding to it.
"""
