"""Structured Streaming jobs: landed readings in, facts and statistics out.

Every query has its own checkpoint folder, so a restart resumes where it
stopped: files already read are not read again, and sinks are idempotent
(the Parquet file sink commits through its own log; keyed sinks upsert; batch
fragments overwrite their own ``batch_id`` partition).
"""
