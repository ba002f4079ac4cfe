"""Structured Streaming versions of the file-arrival jobs.

Every stream reads files with a declared schema, keeps its progress in a checkpoint and
runs with ``trigger(availableNow=True)``. A run processes what has arrived and stops, and
the next run resumes where the checkpoint left off. Outputs are written so that a
replayed micro-batch changes nothing: by the file sink's commit log, or by
overwriting the batch's own partition.
"""
