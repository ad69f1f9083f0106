"""Footfall: clickstream sessionization on Spark.

Raw page-view messages are decoded, grouped into per-user sessions by inactivity gap and
written to keyed tables, in streaming or batch mode. See the README for the package layout.
"""

__version__ = "0.1.0"
