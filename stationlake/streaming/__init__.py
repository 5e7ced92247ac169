"""Structured Streaming jobs for incoming files and the update feed.

Corrections arrive months late and must still be applied, so no job sets a watermark or drops late data.
"""
