"""Carbon-intensity block monitoring on Apache Spark.

The library turns landed API responses and raw half-hourly readings into a typed block table
(max, average and min per block, with a band label), keeps that table current by keyed upserts,
and derives threshold alerts and data-quality reports from it. Every operator is a function from
DataFrames to a DataFrame; I/O sits at the edges in ``sources`` and ``sinks``, whole jobs in
``plans`` and the continuous versions in ``streaming``.
"""

__all__ = ["functions", "operators", "plans", "sinks", "sources", "streaming"]
