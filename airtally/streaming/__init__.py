"""Structured Streaming jobs.

Each job starts its stream and returns a ``RunningJob``. Given the same ``checkpoint`` it resumes
where it stopped, and its outputs are the same as if it had never been interrupted. No job sets a
watermark, so messages are processed however late they arrive.
"""
