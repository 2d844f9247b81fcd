"""Structured Streaming jobs that incrementally update stored tables.

Each ``start_*`` function takes a streaming DataFrame and a target directory, and returns the
running query. The checkpoint is stored inside the target, so restarting a job with the same
target resumes it without data loss or duplicates. With ``interval=None`` a job processes the
available data and stops; with a trigger interval such as ``"1 minute"`` it keeps running.

Watermarks are opt-in, because corrections must be applied however late they arrive.
"""
