"""Churn-risk model quality on held-out months, and the bridge volume monitor."""

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F

from revbridge.operators.churn_risk import churn_features, held_out_auc, with_month_end_facts
from revbridge.operators.health import account_month_activity
from revbridge.operators.monitoring import mrr_volume_monitor
from revbridge.plans import reports
from revbridge.plans.model import RevenueModel
from tests import fixtures as fx


def test_churn_risk_beats_chance_on_held_out_months(spark, data_root):
    location = os.path.join(data_root, "sf0.01")
    scored = reports.churn_risk_model(spark, location)
    assert scored.where("current_mrr <= 0").count() == 0
    assert {r.split for r in scored.select("split").distinct().collect()} == {"training", "held_out"}
    auc = held_out_auc(scored.withColumn("label", F.col("next_month_at_risk").cast("double")))
    assert auc > 0.65
    assert scored.where("risk_score < 0 OR risk_score > 1").count() == 0


def test_churn_features_hold_only_what_was_known(spark):
    """A1's first ticket closed a day after the month ended, so it was open then; A2 logged three churn events."""
    model = RevenueModel(fx.raw_tables(spark), fx.START, fx.END)
    activity = account_month_activity(model.account_months, model.feature_usage_monthly, model.stg_support_tickets)
    known = churn_features(with_month_end_facts(activity, model.stg_support_tickets, model.stg_churn_events))
    got = {(r.account_id, r.month_date.month): (r.open_tickets, r.past_churn_events) for r in known.collect()}
    assert (got["A1", 1], got["A1", 2], got["A1", 3]) == ((1, 0), (1, 0), (0, 0))
    assert (got["A2", 1], got["A2", 2], got["A2", 5]) == ((0, 0), (0, 1), (0, 3))


def _bridge(spark, endings):
    rows, begin = [], Decimal("0")
    for i, end in enumerate(endings):
        end = Decimal(end)
        month = dt.date(2023 + i // 12, i % 12 + 1, 1)
        delta = end - begin
        rows.append((month, begin, delta if delta > 0 else Decimal(0), Decimal(0), Decimal(0),
                     delta if delta < 0 else Decimal(0), Decimal(0), 1, 0, 0, 0 if delta >= 0 else 1, 0, 10,
                     delta, end))
        begin = end
    schema = ("month_date date, beginning_mrr decimal(38,2), new_mrr decimal(38,2), expansion_mrr decimal(38,2), "
              "contraction_mrr decimal(38,2), churned_mrr decimal(38,2), reactivation_mrr decimal(38,2), "
              "new_account_count long, expansion_account_count long, contraction_account_count long, "
              "churned_account_count long, reactivation_account_count long, "
              "ending_active_account_count long, net_new_mrr decimal(38,2), ending_mrr decimal(38,2)")
    return spark.createDataFrame(rows, schema)


def test_monitor_flags_a_spike_only(spark):
    steady = ["1000", "1010", "1020", "1031", "1040", "1050", "1061", "1070"]
    quiet = mrr_volume_monitor(_bridge(spark, steady + ["1080", "1090"]))
    assert quiet.where("is_anomaly AND metric = 'ending_mrr'").count() == 0
    spiked = mrr_volume_monitor(_bridge(spark, steady + ["5000", "5010"]))
    flagged = {(r.month_date, r.metric) for r in spiked.where("is_anomaly").collect()}
    assert (dt.date(2023, 9, 1), "ending_mrr") in flagged


def test_monitor_flags_unreconciled_month(spark):
    bridge = _bridge(spark, ["100", "110", "120"]).withColumn(
        "ending_mrr", F.when(F.col("month_date") == dt.date(2023, 2, 1), F.lit(Decimal("999")))
        .otherwise(F.col("ending_mrr")).cast("decimal(38,2)"))
    gaps = mrr_volume_monitor(bridge).where("metric = 'bridge_gap' AND is_anomaly").collect()
    assert [r.month_date for r in gaps] == [dt.date(2023, 2, 1)]
