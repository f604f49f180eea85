"""Streaming jobs that update tables from incoming files, landed rows and log lines."""
