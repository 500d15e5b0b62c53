"""Structured Streaming versions of the loads: checkpointed, replay-safe, upserting by key."""
