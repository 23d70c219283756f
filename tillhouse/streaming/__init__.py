"""Structured Streaming jobs.

Each job takes a streaming DataFrame or a folder, plus a ``StreamSettings``, and returns the started
query. No job uses a watermark: sales arrive days late, corrections arrive even later, and late data
must not be dropped. Every job can be stopped and resumed without losing or duplicating rows.
"""
