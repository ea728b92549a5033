"""Readers: stored tables, raw article files and archives, the wire log and the feed manifest."""
