"""Structured Streaming versions of the keyed loads, with checkpoints and idempotent micro-batch sinks."""
