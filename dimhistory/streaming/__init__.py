"""Structured Streaming jobs. Each resumes from its checkpoint, and batch replays are idempotent."""
