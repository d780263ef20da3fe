"""Readers and writers: tables, raw log lines, request bodies, the event log."""
