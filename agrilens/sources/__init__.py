"""Readers and writers: stored tables, API pages, landed files, sinks."""
