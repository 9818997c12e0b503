"""Structured Streaming jobs that keep ledger, order and sales results current as rows arrive.

Every job keeps its progress in a checkpoint folder, so a stopped job resumes where it left off.
Results go to an "upsert log": each micro-batch writes the rows it changed under its own batch
folder (overwritten if the batch is replayed after a failure, so nothing counts twice), and the
current table is the latest row per key across batches.
"""
