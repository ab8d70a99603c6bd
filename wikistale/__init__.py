"""Spark-native analytics for wiki link data.

The package loads wiki tables (pages, links, category memberships and
categories), finds pages that are older than the pages they link to, keeps
the most outdated ones per large category, and answers lookups and ad-hoc
SQL over the results.  Every function takes and returns Spark DataFrames;
nothing is collected on the driver except tiny metadata (dump headers,
single scalars).
"""

__version__ = "0.4.0"
