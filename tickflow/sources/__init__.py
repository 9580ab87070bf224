"""Schemas and readers for the archive tables, raw feeds and message topics."""
