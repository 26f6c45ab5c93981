"""Structured Streaming jobs over the movement ledger and the order lines.

Each job reads its source as a file stream, keeps its state in a checkpoint
folder, and writes every micro-batch into a folder named by the batch id with
overwrite. A restarted query replays at most its last uncommitted batch, which
rewrites the same folder, so results are neither lost nor counted twice.
"""
