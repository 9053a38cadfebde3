"""Structured Streaming jobs for the order feed.

Each ``start_*`` function returns the running query. It takes a ``checkpoint`` location, from which
it resumes after a restart without data loss or duplicates, and a trigger ``interval``. With
``interval=None``, the query processes all available data and then stops.
"""
