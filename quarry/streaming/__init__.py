"""Structured Streaming jobs over the posting feed and arriving survey files.

Exactly-once without a transactional table format: every micro-batch writes
its output into its own folder (``batch_id=N``) with overwrite, so a replayed
batch replaces its earlier partial output, and a key ledger (see
:mod:`quarry.streaming.ledger`) drops records whose key an earlier batch
already wrote. Together with the query checkpoint this survives stops,
restarts and lost executors without losing or doubling a record.
"""
