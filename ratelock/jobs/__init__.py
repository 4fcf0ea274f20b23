"""Batch jobs that run operators over the feeds and store the results. All are safe to rerun."""
