"""Readers and writers: stored tables, weekly log lines and API snapshots."""
