"""Structured Streaming jobs on the live feed.

Each job is a function that returns a configured ``DataStreamWriter``. The caller sets the trigger
and starts the query, either continuously or with ``availableNow`` from a scheduler. Each job stores
its checkpoint in its output folder and resumes from it on restart.
"""
