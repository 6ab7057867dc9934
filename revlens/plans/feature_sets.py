"""Which features, used together, are followed by an upgrade more often than usual."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import add_months, as_month
from ..functions.predicates import is_paid, quarter_start
from ..sources.store import TableStore, new_run_id
from ..tables import Tables

FIRST_QUARTER, LAST_QUARTER = "2023-01", "2024-07"
LEAST_PERCENT = 1


def quarterly_features(t: Tables, first_quarter=FIRST_QUARTER, last_quarter=LAST_QUARTER) -> DataFrame:
    """Per account and quarter with usage: the set of features, and whether the account upgraded in the next quarter."""
    first, end = as_month(first_quarter), add_months(as_month(last_quarter), 3)
    used = t.feature_usage.where((F.col("usage_date") >= F.lit(first)) & (F.col("usage_date") < F.lit(end)) & F.col("feature_name").isNotNull())
    used = used.select("subscription_id", quarter_start("usage_date").alias("quarter"), "feature_name").distinct()
    cases = used.join(t.subscriptions.where("account_id IS NOT NULL").select("subscription_id", "account_id"), "subscription_id").groupBy(
        "account_id", "quarter"
    ).agg(F.collect_set("feature_name").alias("features"))
    upgrades = t.subscriptions.where(is_paid() & F.col("upgrade_flag")).select(
        "account_id", F.add_months(quarter_start("start_date"), -3).alias("quarter"), F.lit(True).alias("upgraded")
    ).distinct()
    return cases.join(upgrades, ["account_id", "quarter"], "left").select("features", F.coalesce("upgraded", F.lit(False)).alias("upgraded"))


def _count_sets(cases: DataFrame, names: list[str]) -> DataFrame:
    """Cases that hold each set of up to three ``names``, given by rising places: (i, i, i), (i, i, k) or (i, j, k)."""
    size = len(names)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, size, size, size), np.int64)
        for batch in batches:
            row = np.repeat(np.arange(batch.num_rows), batch["features"].value_lengths().to_numpy())
            place = pc.index_in(batch["features"].flatten(), pa.array(names)).to_numpy(zero_copy_only=False)
            known = ~np.isnan(place.astype(float))
            holds = np.zeros((batch.num_rows, size), np.float32)
            holds[row[known], place[known].astype(int)] = 1
            upgraded = batch["upgraded"].to_numpy(zero_copy_only=False)
            for i in range(size):
                for which, rows in enumerate((holds[:, i] > 0, (holds[:, i] > 0) & upgraded)):
                    total[which, i] += (holds[rows].T @ holds[rows]).astype(np.int64)
        i, j, k = np.nonzero(total[0])
        keep = (i <= j) & ((j < k) | ((i == j) & (j == k)))
        places = [p[keep] for p in (i, j, k)]
        yield pa.RecordBatch.from_arrays(
            [*(pa.array(p, pa.int32()) for p in places), pa.array(total[0][*places]), pa.array(total[1][*places])],
            names=["i", "j", "k", "cases", "upgraded_cases"],
        )

    found = cases.mapInArrow(count, "i int, j int, k int, cases bigint, upgraded_cases bigint")
    return found.groupBy("i", "j", "k").agg(F.sum("cases").alias("cases"), F.sum("upgraded_cases").alias("upgraded_cases"))


def features_before_upgrade(t: Tables, store: TableStore, least_percent: int = LEAST_PERCENT) -> DataFrame:
    """Sets of up to three features that an account used in a quarter, and how often it upgraded in the next one.

    Only sets that at least ``least_percent`` of all cases hold are listed. A
    set can't be that common unless each of its features is, and no more than
    100 / ``least_percent`` times the features of an average case are. So tasks
    count sets of those only, and just their counts are shuffled.
    """
    path = store.write("quarterly_features", quarterly_features(t), new_run_id())
    cases = store.spark.read.parquet(path)
    every, upgraded = cases.agg(F.count("*"), F.count_if("upgraded")).first()
    common = cases.select(F.explode("features").alias("name")).groupBy("name").count().where(F.col("count") * 100 >= every * least_percent)
    names = sorted(r["name"] for r in common.collect())
    listed = F.array(*map(F.lit, names)) if names else F.array().cast("array<string>")
    first, second, third = (F.get(listed, F.col(c)) for c in "ijk")
    single, pair = F.col("i") == F.col("k"), F.col("i") == F.col("j")
    confidence = F.col("upgraded_cases") / F.col("cases")
    return _count_sets(cases, names).where(F.col("cases") * 100 >= every * least_percent).select(
        first.alias("feature_1"), F.when(~single, F.when(pair, third).otherwise(second)).alias("feature_2"), F.when(~pair, third).alias("feature_3"),
        "cases", "upgraded_cases", confidence.alias("confidence"),
        (confidence / F.lit(upgraded / every if upgraded else None).cast("double")).alias("lift"),
    )
