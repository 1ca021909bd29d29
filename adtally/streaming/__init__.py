"""Structured Streaming jobs that incrementally update warehouse tables as feed data arrives.

Restatements and late events are central to these feeds, so late data is never dropped. Job state
is kept either in tables partitioned by day, where a batch reads only the affected days, or per user
in Spark's state store, without a watermark. Every write is keyed by batch or overwrites whole days,
so replaying a batch after a restart is idempotent.
"""
