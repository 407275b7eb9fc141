"""Structured Streaming jobs that keep the zones and panels up to date.

Each job stores its checkpoint next to its output and resumes from it. With an ``interval`` such as
``"1 minute"`` it runs until stopped; without one it processes the available data and terminates.
Late data is always accepted, so no job sets a watermark.
"""
