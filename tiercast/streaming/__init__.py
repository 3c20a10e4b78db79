"""Runners attaching the operators to checkpointed Structured Streaming queries.

Every stored table has its own checkpoint.  Plain appends use Spark's file
sink, which commits each micro-batch to its metadata log exactly once.
Anything that replaces state (merges, running totals, dimensions) runs in
``foreachBatch`` and writes per-batch outputs whose names derive from the
batch id, so a batch replayed after a failure overwrites its own unfinished
output or finds it complete and skips it.
"""
