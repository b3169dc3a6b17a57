"""Structured Streaming jobs. Each ``start`` function returns a running query that can be stopped and restarted.

Late rows are never dropped, so no job uses a watermark. Each stream requires its own warehouse.
"""
