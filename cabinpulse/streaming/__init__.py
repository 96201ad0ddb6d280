"""Structured Streaming jobs for the response feed and the score log.

Every job has a ``start_*`` function that takes a stream and an output directory and returns the
running query, and a ``stream_*`` function that processes all available input in a data directory
and returns the result. A job restarted with the same output directory resumes from its checkpoint.
"""
