"""Readers and writers: stored tables, HTML constituent tables, JSON facts, CSV."""
