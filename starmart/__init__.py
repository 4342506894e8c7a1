"""starmart: dimensional data marts as plain PySpark DataFrame functions.

Generic building blocks live in ``functions`` (column expressions), ``operators``
(history capture, point-in-time joins, incremental merges, data-quality checks,
named metrics), ``sources`` (typed readers and writers) and ``streaming``
(continuous upserts).  ``plans`` applies them to a food-truck point-of-sale
business: staging, snapshots, dimensions, facts, checks, metrics and reports.
"""

__version__ = "0.1.0"
