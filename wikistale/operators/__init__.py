"""Relational operators over the wiki tables, as DataFrame-to-DataFrame functions."""
