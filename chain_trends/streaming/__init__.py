"""Structured Streaming jobs over the transaction feed.

Each job reads the feed with a declared schema, processes every
micro-batch in ``foreachBatch`` and writes what it learns into tables on
shared storage, keyed by the batch's epoch.  After a stop, Spark replays
an unfinished epoch with the same rows and the same id, and the replay
overwrites that epoch's output instead of adding to it, so nothing is
lost or counted twice.
"""
