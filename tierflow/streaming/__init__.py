"""Structured Streaming jobs: the sales and extract loads, run continuously as data arrives.

Each job reads a stream, applies the same plans as the batch layer, and writes to a sink that
survives restarts: a file sink (exactly-once through its metadata log) or ``foreachBatch``
writing one version folder per micro-batch id, so that a replayed batch overwrites itself.
"""
