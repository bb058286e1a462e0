"""Structured Streaming jobs that keep stored tables up to date.

Late data is never dropped, so no job sets a watermark. Micro-batch boundaries, arrival order and
restarts do not affect the final tables, except for the online factor model, which is trained incrementally.
"""
