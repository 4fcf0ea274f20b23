"""DataFrame transformations. Each takes DataFrames and returns one, without reading the system clock or the mart.

Most are lazy. Those that detect hot keys or reuse an intermediate result trigger Spark jobs
when called and materialize their intermediate results in the shared scratch directory.
"""
