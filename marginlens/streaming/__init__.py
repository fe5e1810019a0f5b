"""Incremental jobs driven by Structured Streaming with ``foreachBatch``.

Each micro-batch writes what it adds into a fresh attempt folder and commits
it with a marker named by its batch id, so a batch replayed after a failure
is either recognised as done or written anew, never added twice; the
stream's own checkpoint records which batches the source has delivered.
"""
