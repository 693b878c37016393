"""Structured Streaming versions of the reports, with checkpointed progress and idempotent outputs."""
