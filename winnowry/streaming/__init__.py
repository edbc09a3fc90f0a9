"""Structured Streaming jobs that incrementally update stored tables.

Each job is a :class:`~winnowry.streaming.runner.StreamJob` that can consume any streaming source,
and comes with a function that replays a stored table through it.
"""
