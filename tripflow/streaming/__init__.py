"""Structured Streaming versions of the layers.

Each stream reads raw files as they land, with the feed's raw schema declared up front, and
keeps its progress in a checkpoint, so a stop and restart neither loses nor repeats a file.
"""
