"""cartwise: shopper analytics for a grocery retailer, written as Spark jobs.

The library turns basket lines, products, household demographics, campaign and
coupon files, store locations and saved price-index and weather responses into
household profiles, RFM segments, audiences, spend and category trends,
campaign lift, trade-down panels, regressions with clustered errors and churn
and value models.  Every operator takes and returns DataFrames; named queries
in :mod:`cartwise.plans` read a folder of Parquet tables and return a result.
"""

__version__ = "0.1.0"
