"""Readers for the wiki tables, the raw SQL dumps and the service request log."""
