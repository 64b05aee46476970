"""Audits, estimates and models for monitoring change feeds."""
