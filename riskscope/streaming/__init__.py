"""Structured Streaming versions of the ingest, rate, candidate and scoring jobs.

Every job reads files landing in a folder with a declared schema, keeps its progress in a
checkpoint folder, and writes so that a restart after a stop neither loses nor repeats
rows: file sinks commit each micro-batch once, and ``foreachBatch`` writers overwrite the
partition of their own batch id, so a replayed batch replaces what it wrote before.
"""
