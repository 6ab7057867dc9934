"""How steadily accounts use the product, and how many use each feature."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import config
from ..operators.subscriptions import account_mrr
from ..sources.store import TableStore, new_run_id
from ..tables import Tables

FIRST_DAY = _dt.date(2023, 1, 1)
#: Sketches of 2**15 counters are off by about half a percent.
SKETCH_BITS = 15
SPANS = (1, 7, 30)


def paying_but_quiet_accounts(t: Tables, as_of=config.REPORT_DATE) -> DataFrame:
    """Per paying account: runs of daily use, pauses between used days, and whether it is quiet for longer than ever.

    Usage is reduced to the days of each subscription and then of each account
    before days are put in order, so an account has one row a day at most.
    """
    day = F.lit(config.as_date(as_of))
    used = t.feature_usage.where(F.col("usage_date") <= day).select("subscription_id", "usage_date").distinct()
    days = used.join(t.subscriptions.select("subscription_id", "account_id"), "subscription_id").select("account_id", "usage_date").distinct()
    in_order = Window.partitionBy("account_id").orderBy("usage_date")
    # Days in a row all have the same distance from their place in the order.
    runs = days.where("account_id IS NOT NULL").select(
        "account_id", "usage_date", F.datediff("usage_date", F.lag("usage_date").over(in_order)).alias("pause"),
        F.date_sub("usage_date", F.row_number().over(in_order)).alias("run"),
    ).groupBy("account_id", "run").agg(
        F.count("*").alias("length"), F.max("pause").alias("pause"), F.max("usage_date").alias("last_used")
    )
    habits = runs.groupBy("account_id").agg(
        F.sum("length").alias("used_days"), F.max("length").cast("int").alias("longest_run"),
        F.max("pause").alias("longest_pause"), F.max("last_used").alias("last_used"),
    )
    quiet, none = F.datediff(day, "last_used"), F.lit(0)
    return account_mrr(t.subscriptions, as_of).join(habits, "account_id", "left").select(
        "account_id", F.col("mrr_amount").alias("mrr"), F.coalesce("used_days", none).cast("bigint").alias("used_days"),
        F.coalesce("longest_run", none).alias("longest_run"), F.coalesce("longest_pause", none).alias("longest_pause"),
        "last_used", quiet.alias("quiet_days"), F.coalesce(quiet > F.coalesce("longest_pause", none), F.lit(True)).alias("went_quiet"),
    )


def daily_reach(t: Tables, first, last) -> DataFrame:
    """Per day and feature, and per day for all features, a mergeable sketch of the accounts that used it."""
    used = t.feature_usage.where(F.col("usage_date").between(F.lit(first), F.lit(last)))
    accounts = used.select("subscription_id", "usage_date", "feature_name").distinct().join(
        t.subscriptions.where("account_id IS NOT NULL").select("subscription_id", "account_id"), "subscription_id"
    )
    features = accounts.groupBy("usage_date", "feature_name").agg(F.hll_sketch_agg("account_id", SKETCH_BITS).alias("accounts"))
    return features.select("usage_date", F.lit(False).alias("all_features"), "feature_name", "accounts")


def with_all_features(reach: DataFrame) -> DataFrame:
    """``reach`` and, for each day, the sketch of all its features together."""
    everything = reach.groupBy("usage_date").agg(F.hll_union_agg("accounts").alias("accounts"))
    return reach.unionByName(everything.select("usage_date", F.lit(True).alias("all_features"), F.lit(None).cast("string").alias("feature_name"), "accounts"))


def active_accounts_between(reach: DataFrame, first, last) -> DataFrame:
    """Approximate distinct accounts per feature between two days, from stored sketches alone."""
    days = F.col("usage_date").between(F.lit(config.as_date(first)), F.lit(config.as_date(last)))
    return reach.where(days).groupBy("all_features", "feature_name").agg(
        F.hll_sketch_estimate(F.hll_union_agg("accounts")).alias("accounts")
    )


def rolling_active_accounts(t: Tables, store: TableStore, first=FIRST_DAY, last=config.REPORT_DATE) -> DataFrame:
    """Approximate distinct accounts per day and feature in the 1, 7 and 30 days up to that day.

    Usage is read once, into a table ``daily_reach`` of sketches that the store
    keeps; :func:`active_accounts_between` answers any other range from it. The
    number of sketches follows days and features, not accounts or usage.
    """
    first, last = config.as_date(first), config.as_date(last)
    before, run_id = first - _dt.timedelta(days=max(SPANS) - 1), new_run_id()
    # Sketches of single features are stored first, so that usage isn't read again for all of them.
    path = store.write("feature_reach", daily_reach(t, before, last), run_id)
    path = store.write("daily_reach", with_all_features(store.spark.read.parquet(path)), run_id)
    reach = store.spark.read.parquet(path)
    store.commit(run_id, [("daily_reach", path, reach.count())])
    group = ["all_features", "feature_name"]
    calendar = reach.select(*group).distinct().select(
        *group, F.explode(F.sequence(F.lit(before), F.lit(last))).alias("day")
    )
    kept = reach.select(F.col("all_features").alias("all"), F.col("feature_name").alias("name"), "usage_date", "accounts")
    same = (F.col("day") == F.col("usage_date")) & (F.col("all_features") == F.col("all")) & F.col("feature_name").eqNullSafe(F.col("name"))
    # A window's range needs a number to count days with.
    days = calendar.join(kept, same, "left").withColumn("number", F.datediff("day", F.lit(first)))
    counts = [
        F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("accounts").over(
            Window.partitionBy(*group).orderBy("number").rangeBetween(1 - span, 0)
        )), F.lit(0)).cast("bigint").alias(f"accounts_{span}d")
        for span in SPANS
    ]
    return days.select("day", *group, *counts).where((F.col("day") >= F.lit(first)) & (F.col(f"accounts_{max(SPANS)}d") > 0))
