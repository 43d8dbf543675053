"""Streaming jobs: micro-batches with checkpointed state and exactly-once outputs."""
