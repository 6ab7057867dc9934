"""Month-end revenue to expect over the next months."""

from __future__ import annotations

from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import config
from ..functions.numeric import money, zero_money
from ..functions.predicates import is_active_at, is_paid, month_start
from ..operators.subscriptions import month_end_mrr
from ..sources.store import TableStore, new_run_id
from ..tables import Tables
from .lifetime import BACK_TEST_DATE, PROFILE, learn_lifetimes, profiled, reached_period, survival

MONTHS = 6
#: Past months whose new revenue gives the trend of new revenue to come.
TREND_MONTHS = 6


def _sum(columns: list[Column]) -> Column:
    return reduce(lambda a, b: a + b, columns)


def expected_mrr(subs: DataFrame, model: PipelineModel, as_of) -> DataFrame:
    """MRR to expect per tier at the ends of the months after ``as_of``, from what was known then.

    Running subscriptions leave at the learned rates. New revenue follows a
    straight line through the last months' and leaves at the same rates.
    Subscriptions are summed per tier, profile and age first.
    """
    day = config.as_date(as_of)
    past = [config.add_months(config.as_month(day), i + 1 - TREND_MONTHS) for i in range(TREND_MONTHS)]
    amount, none = F.col("mrr_amount").cast("double"), F.lit(0.0)
    known = profiled(subs.where(is_paid() & (F.col("start_date") <= F.lit(day)))).groupBy(
        "plan_tier", *PROFILE, reached_period(day).alias("reached")
    ).agg(
        F.coalesce(F.sum(F.when(is_active_at(day), amount)), none).alias("running"),
        *(F.coalesce(F.sum(F.when(month_start("start_date") == F.lit(m), amount)), none).alias(f"new_{i}") for i, m in enumerate(past)),
    )
    curve = survival(model, known.select(*PROFILE).distinct(), MONTHS)
    fresh = curve.where("reached = 0").select(*PROFILE, F.col("kept").alias("kept_of_new"))
    middle = (TREND_MONTHS - 1) / 2
    mean = _sum([F.col(f"new_{i}") for i in range(TREND_MONTHS)]) / TREND_MONTHS
    slope = _sum([F.col(f"new_{i}") * (i - middle) for i in range(TREND_MONTHS)]) / sum((i - middle) ** 2 for i in range(TREND_MONTHS))

    def at_end_of(month: int) -> Column:
        started = [
            (mean + slope * (middle + m)) * (F.col("kept_of_new")[month - m - 1] if m < month else F.lit(1.0)) for m in range(1, month + 1)
        ]
        return _sum([F.col("running") * F.col("kept")[month - 1], *started])

    expected = known.join(curve, [*PROFILE, "reached"]).join(fresh, PROFILE).select(
        "plan_tier", F.posexplode(F.array(*(at_end_of(m) for m in range(1, MONTHS + 1)))).alias("month", "mrr")
    )
    return expected.groupBy("plan_tier", F.add_months(F.lit(config.as_month(day)), F.col("month") + 1).alias("month_start")).agg(
        F.greatest(F.sum("mrr"), none).alias("forecast_mrr")
    )


def forecast_quality(tested: DataFrame, held: DataFrame) -> DataFrame:
    """Absolute errors of the forecast and of repeating the last known MRR (``held``), summed over months."""
    months = tested.groupBy("month_start").agg(F.sum("forecast_mrr").alias("forecast"), F.sum("actual_mrr").cast("double").alias("actual"))
    return months.crossJoin(held).agg(
        F.sum(F.abs(F.col("forecast") - F.col("actual"))).alias("forecast_error"), F.sum(F.abs(F.col("held") - F.col("actual"))).alias("repeat_error")
    )


def mrr_forecast(t: Tables, store: TableStore, as_of=config.REPORT_DATE, back_test=BACK_TEST_DATE) -> DataFrame:
    """Expected MRR per tier for the six months after two dates, with what came of it after the earlier one.

    Nothing dated later than a date influences its forecast. The store keeps
    the forecast and its quality on the back-test.
    """
    back_test, as_of, subs = config.as_date(back_test), config.as_date(as_of), t.subscriptions
    months = [config.add_months(config.as_month(back_test), i + 1) for i in range(MONTHS)]
    known = month_end_mrr(subs, ["plan_tier"], months).select(
        F.col("plan_tier").alias("tier"), F.explode(F.arrays_zip(F.array(*map(F.lit, months)).alias("month"), F.col("mrr"))).alias("of")
    ).select("tier", F.col("of.month").alias("of_month"), F.col("of.mrr").alias("mrr"))
    past, future = (expected_mrr(subs, learn_lifetimes(subs, day), day).withColumn("as_of", F.lit(day)) for day in (back_test, as_of))
    same = F.col("plan_tier").eqNullSafe(F.col("tier")) & (F.col("month_start") == F.col("of_month"))
    tested = past.join(known, same, "left").withColumn("actual_mrr", F.coalesce(money("mrr"), zero_money()))
    columns = ["as_of", "month_start", "plan_tier", "forecast_mrr", "actual_mrr"]
    run_id = new_run_id()
    path = store.write("mrr_forecast", tested.select(*columns).unionByName(future.withColumn("actual_mrr", F.lit(None).cast("decimal(20,2)")).select(*columns)), run_id)
    forecast = store.spark.read.parquet(path)
    held = subs.where(is_active_at(back_test)).agg(F.coalesce(F.sum("mrr_amount").cast("double"), F.lit(0.0)).alias("held"))
    quality = store.write("forecast_quality", forecast_quality(forecast.where(F.col("as_of") == F.lit(back_test)), held), run_id)
    store.commit(run_id, [("mrr_forecast", path, forecast.count()), ("forecast_quality", quality, 1)])
    return forecast
