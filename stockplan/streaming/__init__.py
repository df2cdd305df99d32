"""Structured Streaming jobs that keep the panel, its daily totals and the feed merge current.

Each job reads a table as a stream of files, applies every micro-batch to month-partitioned tables
with ``foreachBatch`` (only the months a batch touches are rewritten), and keeps its progress in a
checkpoint folder, so a stopped job resumes where it left off. Replays of a batch after a failure
are harmless: rows record the last batch applied to them, and a batch never applies twice to a row.
"""
