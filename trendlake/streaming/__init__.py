"""Structured Streaming jobs: each runs until no new input, then stops.

Every stream keeps a checkpoint, so a stopped job restarted later resumes
after the last committed batch: nothing is lost and nothing is counted
twice. Sinks are append-only file sinks, which commit exactly once.
"""
