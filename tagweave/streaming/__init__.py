"""Streaming, restartable and incremental annotation jobs."""
