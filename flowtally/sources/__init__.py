"""Readers: stored tables, CSV folders, file-backed streams and broker topics."""
