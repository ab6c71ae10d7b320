"""Structured Streaming jobs.

Each stream writes every micro-batch into its own ``epochs/epoch=<id>`` partition with
dynamic partition overwrite. A micro-batch that is run again after a failure (same epoch id,
same input, as recorded in the checkpoint) replaces its own output, so restarts neither
repeat nor skip input. Results are read by combining the newest compaction with the epochs
after it (see ``common.EpochTable``).
"""
