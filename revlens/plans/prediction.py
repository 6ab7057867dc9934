"""Which active accounts will churn soon, learned from past churn."""

from __future__ import annotations

import datetime as _dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import config
from ..functions.predicates import is_active_at, is_paid, tier_rank
from ..operators.support import support_stats
from ..operators.usage import usage_stats
from ..sources.store import TableStore, new_run_id
from ..tables import Tables

LEARN_DATE = _dt.date(2024, 6, 30)
SCORE_DATE = _dt.date(2024, 9, 30)
HORIZON_DAYS = 90
FEATURES = [
    "mrr", "active_subscriptions", "ended_subscriptions", "new_subscriptions", "upgrades", "downgrades", "renewing", "tier", "tenure",
    "past_churns", "recent_churns", "reactivations", "since_churn", "usage", "usage_records", "errors", "tickets", "escalations",
]


def churn_history(t: Tables, as_of, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """What was known of each active account at ``as_of``, and whether it ``churned`` within the horizon after.

    Only rows dated up to ``as_of`` give features; a later end date of a
    subscription counts as none.
    """
    as_of = config.as_date(as_of)
    day, since = F.lit(as_of), as_of - _dt.timedelta(days=config.LOOKBACK_DAYS)
    next_day = F.lit(_dt.datetime.combine(as_of + _dt.timedelta(days=1), _dt.time())).cast("timestamp_ntz")
    active = is_active_at(as_of)
    subs = (
        t.subscriptions.where(is_paid() & (F.col("start_date") <= day) & F.col("account_id").isNotNull())
        .groupBy("account_id").agg(
            F.sum(F.when(active, F.col("mrr_amount"))).cast("double").alias("mrr"),
            F.count_if(active).alias("active_subscriptions"),
            F.count_if(F.col("end_date") <= day).alias("ended_subscriptions"),
            F.count_if(F.col("start_date") > F.lit(since)).alias("new_subscriptions"),
            F.count_if("upgrade_flag").alias("upgrades"),
            F.count_if("downgrade_flag").alias("downgrades"),
            F.count_if(active & F.col("auto_renew_flag")).alias("renewing"),
            F.max(F.when(active, tier_rank())).alias("tier"),
            F.datediff(day, F.min("start_date")).alias("tenure"),
        ).where("active_subscriptions > 0")
    )
    past, later = F.col("churn_date") <= day, F.col("churn_date") > day
    churn = (
        t.churn_events.where(F.col("churn_date") <= F.date_add(day, horizon_days)).groupBy("account_id").agg(
            F.count_if(past).alias("past_churns"),
            F.count_if(past & (F.col("churn_date") > F.lit(since))).alias("recent_churns"),
            F.count_if(past & F.col("is_reactivation")).alias("reactivations"),
            F.datediff(day, F.max(F.when(past, F.col("churn_date")))).alias("since_churn"),
            (F.count_if(later) > 0).alias("churned"),
        )
    )
    usage = usage_stats(t.feature_usage.where(F.col("usage_date") <= day), t.subscriptions, since).select(
        "account_id", F.col("total_usage").alias("usage"), "usage_records", F.col("total_errors").alias("errors")
    )
    tickets = support_stats(t.support_tickets.where(F.col("submitted_at") < next_day), since).select("account_id", "tickets", "escalations")
    rows = subs
    for facts in (churn, usage, tickets):
        rows = rows.join(facts, "account_id", "left")
    # Amounts and counts are heavy-tailed; an account without any has 0.
    return rows.select(
        "account_id", F.coalesce("churned", F.lit(False)).alias("churned"),
        *(F.log1p(F.greatest(F.coalesce(F.col(c).cast("double"), F.lit(0.0)), F.lit(0.0))).alias(c) for c in FEATURES),
    )


def churn_prediction(
    t: Tables, store: TableStore, learn_date=LEARN_DATE, score_date=SCORE_DATE, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Probability that each account active at ``score_date`` churns within the horizon, and whether it did.

    The store keeps the learned pipeline (``churn_model``), the scores and
    their ``ranking_quality``: the chance that an account that churned has a
    higher probability than one that didn't. If no account was active at
    ``learn_date``, every probability is 0.5 and there is no model.
    """
    run_id, entries = new_run_id(), []
    past = store.spark.read.parquet(store.write("churn_history", churn_history(t, learn_date, horizon_days), run_id))
    now = churn_history(t, score_date, horizon_days)
    if past.isEmpty():
        scored = now.select("account_id", F.lit(0.5).alias("churn_probability"), "churned")
    else:
        steps = [VectorAssembler(inputCols=FEATURES, outputCol="features"), LogisticRegression(labelCol="label", regParam=0.01)]
        model = Pipeline(stages=steps).fit(past.withColumn("label", F.col("churned").cast("double")))
        model.write().save(f"{store.root}/churn_model/run={run_id}")
        probability = vector_to_array("probability")[1]
        scored = model.transform(now).select("account_id", probability.alias("churn_probability"), "churned")
    path = store.write("churn_scores", scored, run_id)
    scored = store.spark.read.parquet(path)
    entries.append(("churn_scores", path, scored.count()))
    if scored.select("churned").distinct().count() == 2:
        judge = BinaryClassificationEvaluator(rawPredictionCol="churn_probability", labelCol="label")
        quality = judge.evaluate(scored.withColumn("label", F.col("churned").cast("double")))
        report = store.spark.createDataFrame([(config.as_date(score_date), quality)], "score_date date, ranking_quality double")
        entries.append(("ranking_quality", store.write("ranking_quality", report, run_id), 1))
    store.commit(run_id, entries)
    return scored
