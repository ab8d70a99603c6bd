"""Whole jobs: table publishing, the refresh and derivation jobs, the query service."""
