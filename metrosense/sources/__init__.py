"""Readers for stored tables, landed payloads and reference files."""
