"""Readers and writers: declared-schema table scans, clean table output, CSV."""
