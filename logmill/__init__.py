"""logmill: web access-log analytics on Spark.

Access-log lines are parsed into a raw layer, de-duplicated and normalised into
a cleansed layer, typed into a curated layer and rolled up per hour and client
and per hour. Every step is a DataFrame-to-DataFrame function built from
Spark's own column expressions, so Catalyst can prune, push down and fuse the
whole chain; I/O lives at the edges in ``sources`` and ``sinks``.
"""

__version__ = "0.1.0"
