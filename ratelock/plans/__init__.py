"""Predefined queries: each takes a SparkSession and a feed directory, and returns a DataFrame.

A query that wraps a job runs that job in a temporary mart and returns its output. Dates and
other parameters are keyword arguments, with default values defined in `defaults`.
"""
