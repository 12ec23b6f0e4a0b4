"""Streaming jobs, organized by domain.

A job is a function that takes its input directories and registers queries on a ``StreamJob``. Its
output tables are defined in the same module. ``delay_s`` is the allowed lateness relative to the
latest event. Each ``replay_...`` function runs a job over the stored tables and returns its
output.
"""
