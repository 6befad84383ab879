"""Joins in which one key holds a large share of all rows: the finished plan splits its partition."""

import pytest
from pyspark.sql import functions as F

from revbridge.operators import usage_reports as ur
from revbridge.plans import refresh
from revbridge.plans.model import RevenueModel
from revbridge.sources import RawTables
from tests import fixtures as fx

CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20KB",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20KB",
}


@pytest.fixture
def raw(spark, tmp_path):
    """Tables in which one account has half of all tickets and one subscription half of all usage."""
    saved = {key: spark.conf.get(key, None) for key in CONF}
    for key, value in CONF.items():
        spark.conf.set(key, value)
    small = fx.raw_tables(spark).as_dict()
    many = spark.range(40_000).repartition(16).withColumn("hot", F.col("id") % 2 == 0)

    def grown(name, key, hot, **columns):
        one = small[name].limit(1)
        rows = many.crossJoin(F.broadcast(one)).withColumn(key, F.when(F.col("hot"), hot).otherwise(F.concat(F.lit("x"), "id")))
        for column, value in columns.items():
            rows = rows.withColumn(column, value)
        path = str(tmp_path / name)
        rows.select(*one.columns).write.parquet(path)
        return spark.read.parquet(path)

    small["support_tickets"] = grown("support_tickets", "account_id", "A1", ticket_id=F.uuid())
    small["feature_usage"] = grown("feature_usage", "subscription_id", "S1", usage_id=F.uuid())
    yield RawTables(**small)
    for key, value in saved.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def _splits(df) -> bool:
    """Whether a join of the plan that really ran was split for a large key."""
    execution = df._jdf.queryExecution()
    execution.executedPlan().execute().count()
    return "skew=true" in execution.executedPlan().toString()


def test_ticket_facts_split_a_large_account(raw):
    facts = RevenueModel(raw).support_ticket_facts
    assert _splits(facts)
    assert facts.where("industry = 'Software'").count() == 20_000 and facts.count() == 40_000


def test_usage_outside_splits_a_large_subscription(raw):
    outside = ur.usage_outside_subscription(raw.feature_usage, raw.subscriptions)
    assert _splits(outside)
    assert outside.groupBy("issue").count().collect() == [("unknown_subscription", 20_000)]


def test_row_checks_split_large_parents(raw):
    flagged = refresh.row_failures(raw.as_dict())
    for name in ("support_tickets", "feature_usage"):
        assert _splits(flagged[name]), name
        assert flagged[name].where("size(failed_checks) > 0").count() == 20_000
