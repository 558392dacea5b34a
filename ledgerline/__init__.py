"""Ledger analytics on Spark: load, validate, curate and report personal-finance transactions.

Every operator is a function from DataFrames to a DataFrame built from Spark's own
column functions, so the same plan runs on a laptop or a large cluster.
"""

__version__ = "0.1.0"
