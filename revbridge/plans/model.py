"""The dataset model: every staged, intermediate and mart dataset of one run.

:class:`RevenueModel` wires the operators together in dependency order, as
lazy DataFrames.  Nothing but the small context of tickets and a count of
accounts and subscriptions runs until a caller collects or writes a dataset;
each dataset is built once per model object.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from revbridge.operators import accounts as acct
from revbridge.operators import revenue as rev
from revbridge.operators import staging as stg
from revbridge.session import pin_table
from revbridge.settings import DEFAULT_END_MONTH, DEFAULT_START_MONTH, check_window
from revbridge.sources import RawTables, read_raw


class RevenueModel:
    """All datasets derived from the five raw tables for one reporting window."""

    def __init__(self, raw: RawTables, start_month=DEFAULT_START_MONTH, end_month=DEFAULT_END_MONTH):
        self.raw = raw
        self.start_month, self.end_month = check_window(start_month, end_month)

    @classmethod
    def load(cls, spark: SparkSession, location: str, start_month: dt.date | str = DEFAULT_START_MONTH,
             end_month: dt.date | str = DEFAULT_END_MONTH) -> "RevenueModel":
        """Model over the raw Parquet tables stored under ``location``."""
        return cls(read_raw(spark, location), start_month, end_month)

    @property
    def spark(self) -> SparkSession:
        return self.raw.accounts.sparkSession

    # staging
    @cached_property
    def stg_accounts(self) -> DataFrame:
        return stg.stage_accounts(self.raw.accounts)

    @cached_property
    def stg_subscriptions(self) -> DataFrame:
        return stg.stage_subscriptions(self.raw.subscriptions)

    @cached_property
    def stg_feature_usage(self) -> DataFrame:
        return stg.stage_feature_usage(self.raw.feature_usage)

    @cached_property
    def stg_support_tickets(self) -> DataFrame:
        return stg.stage_support_tickets(self.raw.support_tickets)

    @cached_property
    def stg_churn_events(self) -> DataFrame:
        return stg.stage_churn_events(self.raw.churn_events)

    # intermediate
    @cached_property
    def month_spine(self) -> DataFrame:
        return rev.month_spine(self.spark, self.start_month, self.end_month)

    @cached_property
    def subscription_months(self) -> DataFrame:
        return rev.subscription_months(self.stg_subscriptions, self.start_month, self.end_month)

    @cached_property
    def account_monthly_mrr(self) -> DataFrame:
        return rev.account_monthly_mrr(self.stg_accounts, self.stg_subscriptions,
                                       self.start_month, self.end_month)

    @cached_property
    def account_mrr_changes(self) -> DataFrame:
        return rev.account_mrr_changes(self.account_monthly_mrr)

    @cached_property
    def account_ids(self) -> DataFrame:
        """Each distinct account id once."""
        return self.stg_accounts.select("account_id").distinct()

    @cached_property
    def account_months(self) -> DataFrame:
        """One row per distinct account and window month, with MRR, counts and movement.

        An account listed several times counts once here; its movement is the
        one computed against the previous month.
        """
        monthly = rev.account_monthly_mrr(self.stg_accounts, self.stg_subscriptions,
                                          self.start_month, self.end_month, each_once=True)
        return rev.with_movements(monthly)

    # marts
    @cached_property
    def dim_accounts(self) -> DataFrame:
        return acct.dim_accounts(self.stg_accounts, self.stg_subscriptions, self.stg_churn_events,
                                 self.stg_support_tickets)

    @cached_property
    def mrr_waterfall_detail(self) -> DataFrame:
        return rev.mrr_waterfall_detail(self.account_mrr_changes, self.stg_accounts, self.stg_churn_events,
                                        self.start_month, self.end_month)

    @cached_property
    def mrr_waterfall_monthly(self) -> DataFrame:
        """The bridge, fed from weighted movements: it needs none of the detail's joins."""
        return rev.mrr_waterfall_monthly(rev.with_listing_weight(self.account_mrr_changes), weight="weight")

    @cached_property
    def ticket_context(self) -> DataFrame:
        """Industry and current plan per account row, stored when first used.

        Tickets then meet a plain table, not the result of another join, so Spark can split the partition of an
        account with very many tickets.
        """
        return pin_table(acct.account_context(self.stg_accounts, self.stg_subscriptions), "ticket-context")

    @cached_property
    def support_ticket_facts(self) -> DataFrame:
        return acct.support_ticket_facts(self.stg_support_tickets, self.ticket_context)

    @cached_property
    def feature_usage_monthly(self) -> DataFrame:
        return acct.feature_usage_monthly(self.stg_feature_usage, self.stg_subscriptions)

    def marts(self) -> dict[str, DataFrame]:
        """The five stored marts under their table names."""
        return {
            "dim_accounts": self.dim_accounts,
            "fct_mrr_waterfall": self.mrr_waterfall_detail,
            "fct_mrr_waterfall_monthly": self.mrr_waterfall_monthly,
            "fct_support_tickets": self.support_ticket_facts,
            "fct_feature_usage_monthly": self.feature_usage_monthly,
        }
