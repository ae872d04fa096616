"""Structured Streaming versions of the incremental loads.

Each stream reads extract files with a declared schema, removes webhook or
extract replays with bounded state (watermark on the arrival time), keeps
its aggregates in Spark's state store and upserts what changed in each
micro-batch into a table, so a stop and restart from the checkpoint resumes
where it left off and re-running a micro-batch rewrites the same rows.
"""
