"""Streaming jobs: resume across restarts, count replayed batches once, equal the batch result."""

import os

import pyspark.sql.functions as F

from revbridge.operators.accounts import account_context, feature_usage_monthly, support_ticket_facts
from revbridge.plans.model import RevenueModel
from revbridge.streaming.ticket_facts import TicketFactsStream
from revbridge.streaming.usage_rollup import UsageRollup
from tests.compare import normalise


def _deliver(df, folder, order_col, parts):
    """Write ``df`` as ``parts`` files in ``order_col`` order, one folder write per part."""
    bounds = df.select(F.percentile_approx(order_col, [i / parts for i in range(1, parts)])).first()[0]
    edges = [None] + list(bounds) + [None]
    for i in range(parts):
        cond = F.lit(True)
        if edges[i] is not None:
            cond = cond & (F.col(order_col) > edges[i])
        if edges[i + 1] is not None:
            cond = cond & (F.col(order_col) <= edges[i + 1])
        df.where(cond).coalesce(1).write.mode("append").parquet(folder)


def test_usage_rollup_resumes_and_counts_once(spark, sf_small, tmp_path):
    model = RevenueModel.load(spark, sf_small)
    usage, subs = model.raw.feature_usage, model.stg_subscriptions
    source = str(tmp_path / "usage")
    half = usage.where(F.col("loaded_at") <= F.lit("2023-06-01").cast("timestamp_ntz"))
    rest = usage.where(~(F.col("loaded_at") <= F.lit("2023-06-01").cast("timestamp_ntz")))
    _deliver(half, source, "loaded_at", 2)
    rollup = UsageRollup(str(tmp_path / "state"))
    rollup.start(spark, source, subs, max_files_per_trigger=1).awaitTermination()
    _deliver(rest, source, "loaded_at", 2)
    rollup.start(spark, source, subs, max_files_per_trigger=1).awaitTermination()
    rollup.start(spark, source, subs, max_files_per_trigger=1).awaitTermination()
    expected = feature_usage_monthly(model.stg_feature_usage, subs)
    assert normalise(rollup.read(spark).collect()) == normalise(expected.collect())


def test_replayed_batch_is_not_double_counted(spark, sf_small, tmp_path):
    model = RevenueModel.load(spark, sf_small)
    usage, subs = model.raw.feature_usage, model.stg_subscriptions
    rollup = UsageRollup(str(tmp_path / "state"))
    rollup.apply_batch(usage, 0, subs)
    rollup.apply_batch(usage, 0, subs)
    expected = feature_usage_monthly(model.stg_feature_usage, subs)
    assert normalise(rollup.read(spark).collect()) == normalise(expected.collect())


def test_ticket_facts_written_once_across_restarts(spark, sf_small, tmp_path):
    model = RevenueModel.load(spark, sf_small)
    context = account_context(model.stg_accounts, model.stg_subscriptions)
    source = str(tmp_path / "tickets")
    tickets = model.raw.support_tickets
    _deliver(tickets, source, "submitted_at", 3)
    stream = TicketFactsStream(str(tmp_path / "state"))
    stream.start(spark, source, context, max_files_per_trigger=1).awaitTermination()
    stream.start(spark, source, context, max_files_per_trigger=1).awaitTermination()
    expected = support_ticket_facts(model.stg_support_tickets, context)
    got = stream.read(spark)
    assert got.count() == expected.count()
    assert normalise(got.collect()) == normalise(expected.collect())
    assert os.path.isdir(os.path.join(stream.output_path, "_spark_metadata"))


def test_compaction_keeps_the_rollup(spark, sf_small, tmp_path):
    model = RevenueModel.load(spark, sf_small)
    usage, subs = model.raw.feature_usage, model.stg_subscriptions
    source = str(tmp_path / "usage")
    _deliver(usage, source, "loaded_at", 3)
    rollup = UsageRollup(str(tmp_path / "state"))
    rollup.start(spark, source, subs, max_files_per_trigger=1).awaitTermination()
    before = normalise(rollup.read(spark).collect())
    rollup.compact(spark)
    batches = {r.batch_id for r in spark.read.parquet(rollup.partials_path).select("batch_id").distinct().collect()}
    assert batches == {-1, 2}
    rollup.apply_batch(usage.limit(0), 7, subs)
    assert normalise(rollup.read(spark).collect()) == before
    expected = feature_usage_monthly(model.stg_feature_usage, subs)
    assert before == normalise(expected.collect())


def test_replay_after_compaction_counts_once(spark, sf_small, tmp_path):
    model = RevenueModel.load(spark, sf_small)
    usage, subs = model.raw.feature_usage, model.stg_subscriptions
    rollup = UsageRollup(str(tmp_path / "state"))
    rollup.apply_batch(usage.where("subscription_id IS NULL"), 0, subs)
    early = usage.where("loaded_at < '2024-01-01'")
    late = usage.where("loaded_at >= '2024-01-01'")
    rollup.apply_batch(early, 1, subs)
    rollup.apply_batch(late, 2, subs)
    rollup.compact(spark)
    rollup.apply_batch(late, 2, subs)
    expected = feature_usage_monthly(model.stg_feature_usage, subs)
    assert normalise(rollup.read(spark).collect()) == normalise(expected.collect())
