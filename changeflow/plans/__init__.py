"""Batch jobs, and the silver targets that batch and streaming jobs share."""
