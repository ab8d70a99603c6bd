"""Structured Streaming jobs over the request log and landed dump lines.

Every stream keeps its progress in a checkpoint folder and writes through a
sink that is idempotent per micro-batch, so a restart after a stop neither
loses nor repeats results.
"""
