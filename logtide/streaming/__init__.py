"""Structured Streaming jobs.

Every job reuses the batch transformations of ``logtide.plans`` on each
micro-batch inside ``foreachBatch`` and writes through a replay-safe sink, so
a replayed batch, a restart from the checkpoint, or a different cut of the
input into batches leaves the results unchanged.  Triggers are parameters:
a processing-time interval for a live stream, ``{"availableNow": True}`` to
drain what is there and stop (backfills, tests).
"""
