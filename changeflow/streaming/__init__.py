"""Structured Streaming jobs. Each resumes from a checkpoint, processes available data and stops."""
