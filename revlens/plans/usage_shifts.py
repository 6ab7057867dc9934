"""When the level at which a feature is used changed."""

from __future__ import annotations

import datetime as _dt
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import config
from ..tables import Tables, distinct_usage

FIRST_DAY, LAST_DAY = _dt.date(2023, 1, 1), _dt.date(2024, 12, 31)
LEAST_DAYS = 28
#: What another period costs, in units of the daily noise times the logarithm of all days.
PERIOD_COST = 3


def steady_periods(values: np.ndarray, least: int = LEAST_DAYS) -> list[int]:
    """First places of the consecutive periods in which ``values`` stay closest to their mean.

    Each period has ``least`` values or more and costs something, so that noise
    alone gives none. Among equal costs, the fewest periods win, then the
    earliest starts. The best division of every beginning of the series is
    found from those of shorter ones.
    """
    count = len(values)
    noise = float(np.mean(np.diff(values) ** 2)) / 2 if count > 1 else 0.0
    price = PERIOD_COST * noise * math.log(max(count, 1))
    values = values - values.mean()
    sums, squares = (np.append(0, np.cumsum(v)) for v in (values, values**2))
    tolerance = 1e-9 * (squares[-1] + price)
    cost, starts = np.full(count + 1, np.inf), {0: ()}
    cost[0] = 0
    for end in range(min(least, count), count + 1):
        begin = np.append(0, np.arange(least, end - least + 1))
        spread = squares[end] - squares[begin] - (sums[end] - sums[begin]) ** 2 / (end - begin)
        total = cost[begin] + spread + price
        cost[end] = total.min()
        equal = begin[total <= cost[end] + tolerance].tolist()
        best = min(equal, key=lambda b: (len(starts[b]), (*starts[b], b)))
        starts[end] = (*starts[best], best)
    return list(starts[count])


def feature_usage_shifts(t: Tables, first=FIRST_DAY, last=LAST_DAY) -> DataFrame:
    """Per feature, consecutive periods of steady daily usage, with their total and mean.

    Levels are compared on a logarithmic scale, so a doubling counts the same
    for rare and common features. Usage is summed by day before features are
    looked at one by one, so a feature has one row for each day at most.
    """
    first, last = config.as_date(first), config.as_date(last)
    days = (last - first).days + 1
    usage = t.feature_usage.where(F.col("usage_date").between(F.lit(first), F.lit(last)))
    daily = distinct_usage(usage, "feature_name", "usage_date", "usage_count").groupBy(
        "feature_name", F.datediff("usage_date", F.lit(first)).alias("day")
    ).agg(F.greatest(F.coalesce(F.sum("usage_count"), F.lit(0)), F.lit(0)).alias("uses"))

    def divide(rows: pa.Table) -> pa.Table:
        uses = np.zeros(days, np.int64)
        uses[rows["day"].to_numpy()] = rows["uses"].to_numpy()
        starts = steady_periods(np.log1p(uses))
        lengths = np.diff([*starts, days])
        totals = np.add.reduceat(uses, starts)
        return pa.table({
            "feature_name": pa.array([rows["feature_name"][0].as_py()] * len(starts), pa.string()),
            "start_date": pa.array([first + _dt.timedelta(days=s) for s in starts], pa.date32()),
            "end_date": pa.array([first + _dt.timedelta(days=int(s + n) - 1) for s, n in zip(starts, lengths)], pa.date32()),
            "total_usage": totals, "daily_usage": totals / lengths,
        })

    return daily.groupBy("feature_name").applyInArrow(
        divide, "feature_name string, start_date date, end_date date, total_usage bigint, daily_usage double"
    )
