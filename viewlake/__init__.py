"""Spark-native analytics for subscriber viewing logs.

Landed JSON envelopes (bronze) are validated and deduplicated into a daily
Parquet event table (silver), rolled up into per-customer recency/frequency
profiles (gold) and summarised by report queries.  Every transform is a
``DataFrame -> DataFrame`` function; only the modules under ``sources`` and
``plans`` touch storage.
"""

__all__ = ["session", "schemas"]
