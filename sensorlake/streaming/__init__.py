"""Structured Streaming jobs. Each resumes from its checkpoint and tolerates micro-batch replays.

Each output directory is tied to one checkpoint. Every `start_*` function returns the running query.
"""
