"""The continuous jobs: Structured Streaming queries over posts and raw
messages landing as files, with checkpointed progress and idempotent,
batch-keyed writes so a stopped or retried job resumes without loss or
duplicates."""
