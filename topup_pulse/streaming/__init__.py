"""Structured Streaming jobs: ``foreachBatch`` over the topic with idempotent per-batch stores."""
