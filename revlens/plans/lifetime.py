"""How long active subscriptions will last, learned from those that ended, and what they are worth."""

from __future__ import annotations

import datetime as _dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import config
from ..functions.predicates import is_active_at, is_paid, lookup
from ..sources.store import TableStore, new_run_id
from ..tables import Tables

BACK_TEST_DATE = _dt.date(2024, 6, 30)
PERIOD_DAYS = 30
HORIZON_PERIODS = 6
#: Periods after the start with a rate of their own; later ones share the last.
LAST_PERIOD = 18
PROFILE = ["tier", "billing", "renews"]
_INDICATORS = {
    "enterprise": "tier = 'Enterprise'", "pro": "tier = 'Pro'", "annual": "billing = 'annual'", "renewing": "renews",
} | {f"period_{i}": f"period = {i}" for i in range(LAST_PERIOD)}


def profiled(subs: DataFrame) -> DataFrame:
    """What may tell how long a subscription lasts; rare spellings count as other values."""
    return subs.select(
        "*", F.when(F.col("plan_tier").isin("Enterprise", "Pro"), F.col("plan_tier")).otherwise("Other").alias("tier"),
        F.when(F.col("billing_frequency") == "annual", "annual").otherwise("other").alias("billing"),
        F.coalesce("auto_renew_flag", F.lit(False)).alias("renews"),
    )


def reached_period(as_of) -> Column:
    """Whole periods since the start, up to the last one with a rate of its own."""
    return F.least(F.floor(F.datediff(F.lit(config.as_date(as_of)), "start_date") / PERIOD_DAYS), F.lit(LAST_PERIOD)).cast("int")


def observed_periods(subs: DataFrame, as_of) -> DataFrame:
    """Per profile and period after the start, subscriptions that had it and those that ended in it, as known at ``as_of``.

    A period counts if it is over by then. Subscriptions are counted by their
    last such period first, so only those counts are spread over earlier ones.
    """
    day = F.lit(config.as_date(as_of))
    whole = F.floor((F.datediff(day, "start_date") + 1) / PERIOD_DAYS)
    ended_in = F.floor(F.when(F.col("end_date") <= day, F.datediff("end_date", "start_date")) / PERIOD_DAYS)
    known = profiled(subs.where(is_paid() & (F.col("start_date") <= day))).where("end_date IS NULL OR end_date >= start_date")
    last = known.select(
        *PROFILE, F.least(whole - 1, ended_in).cast("int").alias("last"), F.coalesce(ended_in < whole, F.lit(False)).alias("over")
    ).where("last >= 0").groupBy(*PROFILE, "last").agg(F.count("*").alias("n"), F.count_if("over").alias("n_over"))
    return (
        last.select("*", F.explode(F.sequence(F.lit(0), "last")).alias("at"))
        .groupBy(*PROFILE, F.least("at", F.lit(LAST_PERIOD)).alias("period"))
        .agg(F.sum("n").alias("at_risk"), F.sum(F.when(F.col("at") == F.col("last"), F.col("n_over")).otherwise(0)).alias("ended"))
    )


def learn_lifetimes(subs: DataFrame, as_of) -> PipelineModel:
    """A model of the chance that a subscription ends in a period, from what was known at ``as_of``.

    It is fitted on counts per profile and period, a few hundred rows at any
    size. One more subscription for each tier follows the assumed churn rate,
    so there is a model before any subscription ended.
    """
    assumed = subs.sparkSession.createDataFrame(
        [(tier, "other", True, LAST_PERIOD, 1.0, float(config.ASSUMED_MONTHLY_CHURN.get(tier, config.DEFAULT_MONTHLY_CHURN)))
         for tier in ("Enterprise", "Pro", "Other")],
        "tier string, billing string, renews boolean, period int, at_risk double, ended double",
    )
    counts = observed_periods(subs, as_of).unionByName(assumed)
    outcomes = F.array(
        F.struct(F.lit(1.0).alias("label"), F.col("ended").cast("double").alias("weight")),
        F.struct(F.lit(0.0).alias("label"), (F.col("at_risk") - F.col("ended")).cast("double").alias("weight")),
    )
    rows = counts.select(*PROFILE, "period", F.inline(outcomes)).where("weight > 0").coalesce(1)
    indicators = ", ".join(f"CAST({test} AS DOUBLE) AS {name}" for name, test in _INDICATORS.items())
    return Pipeline(stages=[
        SQLTransformer(statement=f"SELECT *, {indicators} FROM __THIS__"),
        VectorAssembler(inputCols=list(_INDICATORS), outputCol="features"),
        LogisticRegression(weightCol="weight", regParam=1e-4),
    ]).fit(rows)


def survival(model: PipelineModel, profiles: DataFrame, periods: int = HORIZON_PERIODS) -> DataFrame:
    """Per profile and period reached: shares ``kept`` after 1, 2, ... further periods, and further periods to expect."""
    reached = F.explode(F.sequence(F.lit(0), F.lit(LAST_PERIOD + periods))).alias("reached")
    grid = profiles.select(*PROFILE, reached).withColumn("period", F.least("reached", F.lit(LAST_PERIOD)))
    rates = model.transform(grid).select(*PROFILE, "reached", vector_to_array("probability")[1].alias("rate"))
    profile = Window.partitionBy(*PROFILE).orderBy("reached")
    before = F.sum(F.log1p(-F.col("rate"))).over(profile.rowsBetween(Window.unboundedPreceding, -1))
    alive = rates.withColumn("alive", F.exp(F.coalesce(before, F.lit(0.0))))
    later = F.coalesce(F.sum("alive").over(profile.rowsBetween(1, Window.unboundedFollowing)), F.lit(0.0))
    # From the last period on, the rate stays as it is.
    rest = F.last(F.col("alive") * (1 - F.col("rate")) / F.col("rate")).over(
        profile.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return alive.select(
        *PROFILE, "reached", F.array(*(F.lead("alive", i).over(profile) / F.col("alive") for i in range(1, periods + 1))).alias("kept"),
        ((later + rest) / F.col("alive")).alias("expected_months"),
    ).where(F.col("reached") <= LAST_PERIOD)


def expected_lifetimes(subs: DataFrame, model: PipelineModel, as_of) -> DataFrame:
    """Chance to end, expected months and value of every subscription active at ``as_of``."""
    day = F.lit(config.as_date(as_of))
    active = profiled(subs.where(is_active_at(as_of))).withColumn("reached", reached_period(as_of))
    ended = F.coalesce(F.col("end_date") <= F.date_add(day, HORIZON_PERIODS * PERIOD_DAYS), F.lit(False))
    value = F.col("mrr_amount").cast("double") * float(config.GROSS_MARGIN) * F.col("expected_months")
    return active.join(survival(model, active.select(*PROFILE).distinct()), [*PROFILE, "reached"]).select(
        day.alias("as_of"), "subscription_id", "account_id", "mrr_amount",
        (1 - F.col("kept")[HORIZON_PERIODS - 1]).alias("end_probability"), "expected_months",
        value.alias("ltv_usd"), ended.alias("ended"), "plan_tier",
    )


def back_test_quality(scored: DataFrame) -> DataFrame:
    """Mean squared errors of the learned chances, of assumed churn rates, and of the same chance for all."""
    assumed = lookup("plan_tier", config.ASSUMED_MONTHLY_CHURN, config.DEFAULT_MONTHLY_CHURN).cast("double")
    ended = F.col("ended").cast("double")
    return scored.agg(
        F.count("*").alias("subscriptions"), F.avg(F.pow(F.col("end_probability") - ended, 2)).alias("learned_error"),
        F.avg(F.pow(1 - F.pow(1 - assumed, HORIZON_PERIODS) - ended, 2)).alias("assumed_error"), F.var_pop(ended).alias("constant_error"),
    )


def learned_lifetime_value(t: Tables, store: TableStore, as_of=config.REPORT_DATE, back_test=BACK_TEST_DATE) -> DataFrame:
    """Value of every subscription active at two dates, by how long such subscriptions lasted before.

    At ``back_test`` the result also tells which ones ended within 180 days;
    nothing dated later than a date influences its predictions. The store keeps
    the learned model of each date (``lifetime_model``), the values, their sum
    per account and the quality of the back-test.
    """
    run_id, scored = new_run_id(), []
    for day in (config.as_date(back_test), config.as_date(as_of)):
        model = learn_lifetimes(t.subscriptions, day)
        model.write().save(f"{store.root}/lifetime_model/run={run_id}/as_of={day}")
        scored.append(expected_lifetimes(t.subscriptions, model, day))
    tested, current = scored
    values = tested.unionByName(current.withColumn("ended", F.lit(None).cast("boolean")))
    path = store.write("lifetime_values", values, run_id)
    values = store.spark.read.parquet(path)
    accounts = values.groupBy("as_of", "account_id").agg(F.count("*").alias("subscriptions"), F.sum("ltv_usd").alias("ltv_usd"))
    quality = back_test_quality(values.where("ended IS NOT NULL"))
    written = [("lifetime_values", path)] + [(n, store.write(n, d, run_id)) for n, d in (("account_values", accounts), ("lifetime_quality", quality))]
    store.commit(run_id, [(name, path, store.count_written(path)) for name, path in written])
    return values.drop("plan_tier")
