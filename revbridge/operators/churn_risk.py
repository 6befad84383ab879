"""Learned customer health score: risk that a paying account churns or contracts next month.

Features come from the account-month activity table: revenue level and
change, tenure, product usage and its trend, and support load, each built
with per-account windows over months (a per-account bound set by the window
length).  Open tickets and logged churn events count only as far as they were
known at the end of the month.  A logistic regression from Spark ML is trained on earlier months and
judged on later ones, so the reported quality is on months the model never saw.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revbridge.functions import month_of
from revbridge.session import fresh_folder, pin_table

FEATURES = (
    "log_mrr", "mrr_change_ratio", "paying_months", "was_new", "was_expansion", "was_contraction",
    "was_reactivation", "log_usage", "usage_trend", "distinct_features", "error_rate",
    "tickets_opened", "tickets_3m", "escalated_3m", "open_tickets", "past_churn_events",
)

AT_RISK = ("churn", "contraction")


def with_month_end_facts(activity: DataFrame, tickets: DataFrame, churn_events: DataFrame) -> DataFrame:
    """``activity`` with the month's tickets that were still open when it ended, and its logged churn events."""
    keys = ["account_id", "month_date"]
    closed = F.col("closed_at").cast("date") <= F.last_day(F.col("submitted_at").cast("date"))
    still_open = tickets.where(~F.coalesce(closed, F.lit(False))).groupBy("account_id", month_of("submitted_at").alias("month_date"))
    logged = churn_events.groupBy("account_id", month_of("churn_date").alias("month_date"))
    joined = activity.join(still_open.agg(F.count(F.lit(1)).alias("open_tickets")), keys, "left").join(
        logged.agg(F.count(F.lit(1)).alias("churn_events")), keys, "left")
    return joined.fillna(0, ["open_tickets", "churn_events"])


def churn_features(activity: DataFrame) -> DataFrame:
    """Paying account-months with model features and, where the next month is known, the label."""
    by_month = Window.partitionBy("account_id").orderBy("month_date")
    last3 = by_month.rowsBetween(-3, -1)
    so_far = by_month.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    mrr = F.col("current_mrr").cast(T.DoubleType())
    prev_mrr = F.lag("current_mrr").over(by_month).cast(T.DoubleType())
    usage = F.col("usage_events").cast(T.DoubleType())
    next_type = F.lead("movement_type").over(by_month)
    enriched = activity.select(
        "account_id", "month_date", "current_mrr", "movement_type",
        F.log1p(F.greatest(mrr, F.lit(0.0))).alias("log_mrr"),
        F.when(prev_mrr > 0, (mrr - prev_mrr) / prev_mrr).otherwise(F.lit(0.0)).alias("mrr_change_ratio"),
        F.count_if(F.col("current_mrr") > 0).over(so_far).cast(T.DoubleType()).alias("paying_months"),
        *[(F.col("movement_type") == t).cast(T.DoubleType()).alias(f"was_{t}")
          for t in ("new", "expansion", "contraction", "reactivation")],
        F.log1p(usage).alias("log_usage"),
        (F.log1p(usage) - F.log1p(F.coalesce(F.avg(usage).over(last3), F.lit(0.0)))).alias("usage_trend"),
        F.col("distinct_features").cast(T.DoubleType()).alias("distinct_features"),
        (F.col("usage_errors") / F.greatest(usage, F.lit(1.0))).alias("error_rate"),
        F.col("tickets_opened").cast(T.DoubleType()).alias("tickets_opened"),
        F.coalesce(F.sum("tickets_opened").over(last3), F.lit(0)).cast(T.DoubleType()).alias("tickets_3m"),
        F.coalesce(F.sum("escalated_tickets").over(last3), F.lit(0)).cast(T.DoubleType()).alias("escalated_3m"),
        F.col("open_tickets").cast(T.DoubleType()).alias("open_tickets"),
        F.sum("churn_events").over(so_far).cast(T.DoubleType()).alias("past_churn_events"),
        F.when(next_type.isNotNull(), next_type.isin(list(AT_RISK)).cast(T.DoubleType())).alias("label"),
    )
    return enriched.where(F.col("current_mrr") > 0)


@dataclass
class ChurnRiskModel:
    """A fitted model with the month that separates training from held-out rows."""

    pipeline: PipelineModel
    holdout_from: object

    def score(self, features: DataFrame) -> DataFrame:
        scored = self.pipeline.transform(features)
        return scored.select(
            "account_id", "month_date", "current_mrr", "movement_type", "label",
            vector_to_array("probability")[1].alias("risk_score"),
            F.when(F.col("month_date") >= F.lit(self.holdout_from), F.lit("held_out"))
            .otherwise(F.lit("training")).alias("split"),
        )


def fit_churn_risk(features: DataFrame, holdout_months: int = 6, max_iter: int = 100) -> ChurnRiskModel:
    """Train on labelled months before the last ``holdout_months`` labelled months."""
    labelled = features.where(F.col("label").isNotNull())
    last = labelled.agg(F.max("month_date")).first()[0]
    holdout_from = F.add_months(F.lit(last), -(holdout_months - 1))
    cutoff = labelled.select(holdout_from.alias("m")).first()["m"]
    train = labelled.where(F.col("month_date") < F.lit(cutoff))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURES), outputCol="raw_features", handleInvalid="keep"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter, regParam=0.01),
    ])
    fitted = pipeline.fit(train)
    # Keep the fitted model in the shared folder and score with the stored copy: a loaded
    # model carries no training summary, which refers to the session and cannot be sent
    # to executors once the session has registered an observation.
    folder = fresh_folder(features.sparkSession, "churn-risk-model")
    fitted.write().save(folder)
    return ChurnRiskModel(PipelineModel.load(folder), cutoff)


def held_out_auc(scored: DataFrame) -> float:
    """Area under the ROC curve on held-out, labelled rows."""
    rows = scored.where((F.col("split") == "held_out") & F.col("label").isNotNull())
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="risk_score", labelCol="label",
                                              metricName="areaUnderROC")
    return evaluator.evaluate(rows)


RISK_COLUMNS = ("account_id", "month_date", "current_mrr", "movement_type", "risk_score", "risk_band",
                "next_month_at_risk", "split")


def churn_risk_scores(activity: DataFrame, holdout_months: int = 6) -> DataFrame:
    """From activity :func:`with_month_end_facts`: risk score and band for every paying account-month, with the observed outcome where known."""
    features = pin_table(churn_features(activity), "churn-risk-features")
    model = fit_churn_risk(features, holdout_months)
    scored = model.score(features)
    band = (F.when(F.col("risk_score") >= 0.5, F.lit("high"))
            .when(F.col("risk_score") >= 0.2, F.lit("medium")).otherwise(F.lit("low")))
    return scored.select(
        "account_id", "month_date", "current_mrr", "movement_type", "risk_score", band.alias("risk_band"),
        (F.col("label") == 1.0).alias("next_month_at_risk"), "split",
    )
