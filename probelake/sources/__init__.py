"""Readers and writers for the bucket, catalog, lake, quarantine and search index."""
