"""Idempotent batch jobs. Each takes the locations of its inputs and outputs."""
