"""Reports kept current while rows arrive, on Structured Streaming.

Sources are folders that new Parquet files land in. Each stream writes an append-only
changelog, one folder per micro-batch (``batch_id=N``). A replayed batch overwrites its own
folder, so a restart from the checkpoint neither loses nor double counts rows. The current
result is read from the changelog with one aggregate.
"""
