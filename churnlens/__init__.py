"""Subscriber-churn analytics on Spark.

The library validates and cleans a raw subscriber extract, bands customers by
tenure, measures churn across contracts, demographics, payment methods and
services, attributes lost recurring revenue to the segments that lose the most,
keeps a current-state subscriber table from a change feed (in batch and as a
stream), and publishes every report as a table a BI tool can read.

Every analysis is a plain DataFrame-to-DataFrame function built from Spark's own
aggregates, so Catalyst prunes columns, pushes filters into the Parquet scan and
combines aggregates map-side before any shuffle.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
