"""Structured Streaming jobs over file sources.

Each job stores its result and its checkpoint under one output path. Restarted with the same path, it resumes without
data loss or duplicates. Results do not depend on arrival order or micro-batch boundaries.
"""
