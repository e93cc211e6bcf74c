"""Readers and writers: raw feeds, raw export chunks, warehouse snapshots, the text corpus."""
