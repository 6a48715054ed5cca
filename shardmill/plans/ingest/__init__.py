"""Ingest the publisher's shards into the raw zone, the curated table and the exploded table."""
