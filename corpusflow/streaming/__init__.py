"""Structured Streaming jobs over the submission and review feeds, with checkpointed, restartable sinks."""
