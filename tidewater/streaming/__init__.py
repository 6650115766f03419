"""Structured Streaming jobs: event-time windows with watermarks, stream-static
and stream-stream joins, de-duplication, custom per-key state, late-row and
dead-letter routing, checkpointed sinks and per-batch upserts."""
