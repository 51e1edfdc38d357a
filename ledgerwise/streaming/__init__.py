"""Incremental offer and monthly activity features over streams of appended files."""
