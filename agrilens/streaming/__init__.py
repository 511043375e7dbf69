"""Structured Streaming versions of the poll-driven chains.

Each stream reads landed JSON Lines files, applies the same DataFrame
transforms as the batch jobs inside ``foreachBatch``, and writes its result
partitioned by micro-batch id.  A retried micro-batch overwrites its own
partition, and the checkpoint records which files were consumed, so a
restart continues where the last run stopped without adding a row twice.
"""
