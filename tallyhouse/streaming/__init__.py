"""Structured Streaming jobs whose output is independent of arrival order, batch size and restarts.

No job sets a watermark, because late data must never be dropped.
"""
