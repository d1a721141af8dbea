"""Structured Streaming versions of the intake: restartable micro-batch jobs."""
