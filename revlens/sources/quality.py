"""Data-quality checks of the declared model.

Each check is a distributed aggregation that returns violations (or
per-column counts) as a DataFrame; only those small results ever need to
reach the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..tables import Tables, deal_out
from .schema import FOREIGN_KEYS, PRIMARY_KEY, TABLES, bounded_columns, required_columns


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _unpivot_counts(t: Tables, table: str, exprs: dict[str, object], value_name: str) -> DataFrame:
    """One aggregation over ``table``; one output row per named expression."""
    row = t.get(table).agg(*[e.alias(c) for c, e in exprs.items()])
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias(value_name))
               for c in exprs]
    return row.select(F.lit(table).alias("table_name"), F.inline(F.array(*entries)))


def check_not_null(t: Tables) -> DataFrame:
    """NULL count of every required column (zero counts included)."""
    frames = [
        _unpivot_counts(t, table, {c: F.count_if(F.col(c).isNull()) for c in required_columns(table)},
                        "null_count")
        for table in TABLES
    ]
    return _union(frames)


def check_primary_key(t: Tables) -> DataFrame:
    """Key values that are NULL or held by more than one row.

    Keys are dealt out before they are counted. Nearly all differ, so a count in
    each input split would hold all keys of the split and remove almost nothing.
    """
    frames = []
    for table in TABLES:
        key = PRIMARY_KEY[table]
        g = deal_out(t.get(table).select(key), key).groupBy(key).agg(F.count(F.lit(1)).alias("occurrences"))
        frames.append(
            g.where(F.col(key).isNull() | (F.col("occurrences") > 1)).select(
                F.lit(table).alias("table_name"),
                F.col(key).alias("key_value"),
                F.col("occurrences").cast("bigint"),
            )
        )
    return _union(frames)


def orphans(child: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """Distinct non-NULL foreign values of ``child`` missing from ``parent``.

    Working on distinct values first keeps a hot foreign key (one parent
    owning a large share of children) from skewing the anti-join.
    """
    values = child.where(F.col(fk).isNotNull()).select(F.col(fk).alias("_v")).distinct()
    return values.join(parent.select(F.col(pk).alias("_v")), "_v", "left_anti")


def check_foreign_key(t: Tables) -> DataFrame:
    """Child rows whose non-NULL foreign key matches no parent row.

    The missing values are rebalanced before child rows look them up, so that
    Spark can split the rows of a value that very many of them share.
    """
    frames = []
    for child, fk, parent, pk in FOREIGN_KEYS:
        ck = PRIMARY_KEY[child]
        missing = orphans(t.get(child), fk, t.get(parent), pk).hint("rebalance")
        rows = t.get(child).select(ck, fk).join(missing, F.col(fk) == F.col("_v"), "left_semi")
        frames.append(
            rows.select(
                F.lit(f"{child}.{fk}").alias("relationship"),
                F.col(ck).alias("child_key"),
                F.col(fk).alias("missing_value"),
            ).distinct()
        )
    return _union(frames)


def check_type_bounds(t: Tables) -> DataFrame:
    """Longest value and count of values over the declared length, per bounded column."""
    frames = []
    for table in TABLES:
        cols = bounded_columns(table)
        aggs = []
        for c, bound in cols:
            aggs.append(F.max(F.length(c)).alias(f"{c}__max"))
            aggs.append(F.count_if(F.length(c) > bound).alias(f"{c}__over"))
        row = t.get(table).agg(*aggs)
        entries = [
            F.struct(
                F.lit(c).alias("column_name"),
                F.lit(bound).cast("int").alias("declared_length"),
                F.col(f"{c}__max").cast("int").alias("max_length"),
                F.col(f"{c}__over").cast("bigint").alias("too_long"),
            )
            for c, bound in cols
        ]
        frames.append(row.select(F.lit(table).alias("table_name"), F.inline(F.array(*entries))))
    return _union(frames)


def table_row_counts(t: Tables) -> DataFrame:
    """Stored row count of each table, repeats and rule breakers included."""
    return _union([
        t.get(n).agg(F.count(F.lit(1)).cast("bigint").alias("count")).select(F.lit(n).alias("tbl"), "count")
        for n in TABLES
    ])


def rule_counts(t: Tables, table: str) -> DataFrame:
    """One row: how many rows ``table`` has, how many break a rule, and how many break each.

    Rules: a NULL in a required column, a NULL or repeated key (every holder
    counts), a non-NULL foreign key without a parent row, and a string over its
    declared length. Parents are checked as read, whether or not they later load.

    Rows are counted per key, and keys per foreign value, before parents are
    looked up. So a key or a parent that very many rows share is one row by then.
    """
    df, key = t.get(table), PRIMARY_KEY[table]
    nulls = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in required_columns(table)])
    too_long = reduce(lambda a, b: a | b, [F.coalesce(F.length(c) > n, F.lit(False)) for c, n in bounded_columns(table)])
    link = next(((fk, t.get(parent).select(F.col(pk).alias("parent_key"))) for child, fk, parent, pk in FOREIGN_KEYS if child == table), None)
    keys = df.groupBy(F.col(key).alias("row_key")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(nulls).alias("nulls"), F.count_if(too_long).alias("too_long"),
        F.count_if(nulls | too_long).alias("spoilt"), *([F.min(link[0]).alias("foreign_key")] if link else []),
    )
    alone = F.col("row_key").isNotNull() & (F.col("rows") == 1)
    counts = [
        F.sum("rows").alias("rows"), F.sum("nulls").alias("nulls"), F.sum("too_long").alias("too_long"),
        F.sum(F.when(alone, 0).otherwise(F.col("rows"))).alias("repeated"), F.count_if(alone & (F.col("spoilt") == 0)).alias("good"),
    ]
    if link:
        foreign_key, parents = link
        # Only a row alone under its key can still be good, and then the smallest foreign value is its own.
        totals = (
            keys.groupBy(F.when(alone, F.col("foreign_key")).alias("foreign_key")).agg(*counts)
            .join(parents.distinct(), F.col("foreign_key") == F.col("parent_key"), "left")
            .withColumn("good", F.when(F.col("foreign_key").isNull() | F.col("parent_key").isNotNull(), F.col("good")))
        )
        orphans_found = (
            df.where(F.col(foreign_key).isNotNull()).groupBy(foreign_key).agg(F.count(F.lit(1)).alias("orphans"))
            .join(parents, F.col(foreign_key) == F.col("parent_key"), "left_anti").agg(F.sum("orphans").alias("orphans"))
        )
    else:
        totals, orphans_found = keys.agg(*counts), df.sparkSession.range(1).select(F.lit(0).alias("orphans"))

    def total(column: str) -> Column:
        return F.coalesce(F.sum(column), F.lit(0))

    return totals.agg(
        total("rows").alias("rows_read"), (total("rows") - total("good")).alias("bad_rows"), total("nulls").alias("not_null"),
        total("repeated").alias("primary_key"), total("too_long").alias("length"),
    ).crossJoin(orphans_found.select(F.coalesce("orphans", F.lit(0)).alias("foreign_key")))
