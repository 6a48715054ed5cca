"""Readers and writers for input tables, ZIP archives, the raw and processed zones, CSV and keyed tables."""
