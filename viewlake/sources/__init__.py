"""Readers and writers: landed envelopes, raw NDJSON, silver, gold and job marks."""
