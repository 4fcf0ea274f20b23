"""Structured Streaming jobs that run during market hours. Each resumes from its checkpoint in the mart."""
