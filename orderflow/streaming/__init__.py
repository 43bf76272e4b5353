"""Structured Streaming forms of the jobs.

Each stream reads a landed table as a file stream and handles micro-batches in
``foreachBatch``.  Every batch writes its outputs to a ``batch_id=N`` partition
with dynamic overwrite, so a batch replayed after a failure replaces its own
earlier attempt instead of adding copies.  Durable state (seen keys, seen cell
values, per-order merge candidates) lives in tables next to the checkpoint and
is read back by later batches, so results do not depend on how the input is
split into micro-batches and survive restarts.
"""
