"""Structured Streaming jobs that keep warehouse tables up to date.

Events can arrive days late and must not be dropped, so no watermark can bound Spark's state store.
State that grows with traffic, such as user-days, sessions or seen events, is therefore kept in the
target table itself, and each micro-batch reads and rewrites only the affected partitions. The state
store holds only state that grows with elapsed time. Every job resumes from its checkpoint, and
replaying a micro-batch is idempotent.
"""
