"""Subscription revenue analytics on Spark.

The package turns five raw extracts of a subscription business (accounts,
subscriptions, product usage, support tickets and churn events) into a monthly
recurring revenue (MRR) waterfall and its companion marts, plus data-quality
checks, incremental refreshes and streaming rollups.

Every operator is a lazy ``DataFrame -> DataFrame`` function; only the writers
in :mod:`revbridge.sources` and :mod:`revbridge.plans` trigger work.
"""

from revbridge.settings import DEFAULT_END_MONTH, DEFAULT_START_MONTH

__all__ = ["DEFAULT_START_MONTH", "DEFAULT_END_MONTH"]
