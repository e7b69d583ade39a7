"""Structured Streaming jobs that incrementally update stored tables.

No job uses a watermark, because late reports must always be counted. Each job produces the same tables for any
arrival order and batch size, and resumes after a restart without losing or duplicating input.
"""
