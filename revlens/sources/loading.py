"""Loading, validating, publishing, de-duplicating and exporting tables."""

from __future__ import annotations

import csv
import io
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, NumericType, StringType, StructField, StructType

from ..tables import Tables, distinct_by_key, shared_keys, split_by_shared_key
from .quality import rule_counts
from .schema import COLUMNS, PRIMARY_KEY, TABLES, conform_schema
from .store import TableStore, new_run_id

RULES = ["not_null", "primary_key", "foreign_key", "length"]

# Spark's CSV writer trims surrounding spaces unless told not to; names such
# as "  Acme " must survive the round trip unchanged.
CSV_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "nullValue": "", "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}
# No field holds a NUL character, so no text is taken for NULL.
READ_OPTIONS = CSV_OPTIONS | {"emptyValue": "", "nullValue": "\0"}


def read_csv_text(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """Every field of a comma-separated export with a header, as text.

    An empty field is NULL and a quoted empty one is empty text. Doubled quotes
    inside quoted fields are unescaped and quoted line breaks are kept.
    """
    return spark.read.options(**READ_OPTIONS, inferSchema=False).option("multiLine", multiline).csv(path)


def load_csv(spark: SparkSession, path: str, table: str, multiline: bool = True) -> DataFrame:
    """Read a comma-separated export with a header into the declared schema.

    Every field is read as text first and then cast, so a value the type
    cannot hold becomes NULL and is caught by the checks instead of failing
    the whole read.
    """
    return conform_schema(read_csv_text(spark, path, multiline), table)


def _misfits(raw: DataFrame, table: str) -> dict[str, tuple[Column, Column]]:
    """Per column: whether its text is no value of the declared type, and whether it is a number too large for it."""
    present, found = set(raw.columns), {}
    for name, kind, _, _ in COLUMNS[table]:
        text = F.col(name) if name in present else F.lit(None).cast("string")
        lost = text.isNotNull() & text.try_cast(kind).isNull()
        digits = r"^\s*[+-]?\d+(\.\d+)?\s*$" if isinstance(kind, DecimalType) else r"^\s*[+-]?\d+\s*$"
        number = text.rlike(digits) if isinstance(kind, NumericType) else F.lit(False)
        found[name] = lost & ~number, lost & number
    return found


def load_csv_exports(spark: SparkSession, folder: str, store: TableStore) -> DataFrame:
    """Load ``<folder>/<table>.csv`` of all tables, parents first, and report what doesn't fit per column.

    A table is written only if each of its fields holds a value of the
    declared type. Every other field goes to ``bad_values`` with its table, the
    row's key, the column and the original text. Nothing is compared with
    other tables here; see :func:`validated_load`.
    """
    run_id, entries, report, bad_rows = new_run_id(), [], [], []
    for table in TABLES:
        raw = read_csv_text(spark, f"{folder.rstrip('/')}/{table}.csv")
        misfits = _misfits(raw, table)
        counts = raw.agg(*(
            F.struct(F.count(name) if name in raw.columns else F.lit(0), F.count_if(wrong), F.count_if(large)).alias(name)
            for name, (wrong, large) in misfits.items()
        )).first()
        bad = [name for name in misfits if counts[name][1] or counts[name][2]]
        report += [(table, name, *counts[name], not bad) for name in misfits]
        if bad:
            fields = [
                F.when(misfits[name][0] | misfits[name][1], F.struct(F.lit(name).alias("column_name"), F.col(name).alias("value")))
                for name in bad
            ]
            bad_rows.append(raw.select(
                F.lit(table).alias("table_name"), F.col(PRIMARY_KEY[table]).alias("row_key"), F.inline(F.array_compact(F.array(*fields)))
            ))
        else:
            path = store.write(table, conform_schema(raw, table), run_id)
            entries.append((table, path, store.count_written(path)))
    if bad_rows:
        path = store.write("bad_values", reduce(DataFrame.unionByName, bad_rows), run_id)
        entries.append(("bad_values", path, store.count_written(path)))
    store.commit(run_id, entries)
    return spark.createDataFrame(
        report, "table_name string, column_name string, values_read bigint, unparsable bigint, out_of_range bigint, loaded boolean"
    )


def validated_load(t: Tables, store: TableStore) -> DataFrame:
    """Check every declared rule, parents first, and publish passing tables.

    Returns one row per table: rows read, rows breaking at least one rule,
    and whether it was loaded. A violation summary per table and rule is
    written beside the loaded tables. Only per-table counts reach the
    driver; the checks themselves are distributed joins and aggregations.
    """
    run_id, entries, report, violations = new_run_id(), [], [], []
    for table in TABLES:
        row = rule_counts(t, table).first()
        report.append((table, row["rows_read"], row["bad_rows"], row["bad_rows"] == 0))
        violations += [(table, rule, row[rule]) for rule in RULES]
        if not row["bad_rows"]:
            entries.append((table, store.write(table, t.get(table), run_id), row["rows_read"]))
    spark = store.spark
    summary = spark.createDataFrame(violations, "table_name string, rule string, violating_rows bigint")
    entries.append(("_violations", store.write("_violations", summary.coalesce(1), run_id), len(violations)))
    store.commit(run_id, entries)
    return spark.createDataFrame(report, "table_name string, rows_read bigint, bad_rows bigint, loaded boolean")


def publish_tables(t: Tables, store: TableStore) -> DataFrame:
    """Write each table once, exact repeats removed, and publish it in the store's database.

    A table already committed in the store is left as it is and its
    recorded row count is reported, so a rerun changes nothing; a run
    stopped before its commit leaves no visible table and is redone.
    """
    spark = store.spark
    current = store.current()
    run_id = new_run_id()
    entries, out = [], []
    for table in TABLES:
        if table in current:
            path, n = current[table]
        else:
            path = store.write(table, distinct_by_key(t.get(table), PRIMARY_KEY[table]), run_id)
            n = store.count_written(path)
            entries.append((table, path, n))
        spark.read.parquet(path).createOrReplaceTempView(table)
        out.append((table, int(n)))
    if entries:
        store.commit(run_id, entries)
    store.publish(TABLES)
    return spark.createDataFrame(out, "table_name string, row_count bigint")


def deduplicate_facts(t: Tables, store: TableStore, tables=("feature_usage", "support_tickets")) -> DataFrame:
    """Write each fact table without exact repeats and quarantine the repeats.

    Returns rows read, kept and removed, and how many key values are still
    held by more than one kept row (rows sharing a key but differing
    elsewhere are not repeats and both stay).

    Only rows that share their key with others are compared. Each distinct one
    is counted once, for all outputs: it is kept, and its further copies are
    set aside. A row that repeats very often takes no more memory than others.
    """
    run_id = new_run_id()
    entries, report = [], []
    for table in tables:
        df, key = t.get(table), PRIMARY_KEY[table]
        marks = shared_keys(df, key).persist()
        single, shared = split_by_shared_key(df, key, marks)
        counted = shared.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n")).persist()
        repeats = counted.where(F.col("_n") > 1).select(*df.columns, F.explode(F.sequence(F.lit(2), F.col("_n"))).alias("copy_number"))
        qpath = store.write(f"{table}_repeats", repeats, run_id)
        kpath = store.write(table, single.unionAll(counted.select(*df.columns)), run_id)
        keys_repeated = counted.groupBy(key).count().where(F.col("count") > 1).count()
        counted.unpersist()
        marks.unpersist()
        n_kept, n_rep = store.count_written(kpath), store.count_written(qpath)
        entries += [(table, kpath, n_kept), (f"{table}_repeats", qpath, n_rep)]
        report.append((table, n_kept + n_rep, n_kept, n_rep, keys_repeated))
    store.commit(run_id, entries)
    return store.spark.createDataFrame(
        report,
        "table_name string, rows_read bigint, rows_kept bigint, repeats_removed bigint, keys_repeated bigint",
    )


REGISTER_SCHEMA = StructType([
    StructField("account_id", StringType()),
    StructField("account_name", StringType()),
    StructField("plan_tier", StringType()),
    StructField("health_score", DecimalType(5, 2)),
    StructField("risk_category", StringType()),
    StructField("revenue_at_stake_usd", DecimalType(20, 2)),
    StructField("estimated_ltv_usd", DecimalType(24, 2)),
    StructField("last_churn_reason", StringType()),
])

def export_csv(df: DataFrame, store: TableStore, name: str) -> str:
    """Write ``df`` as one comma-separated file with a header, in row order.

    Fields holding commas, quotes or line breaks are quoted with inner
    quotes doubled; NULLs are empty fields. Tasks write one part for each range
    of the sort order, and the finished parts are joined behind the header.
    """
    run_id = new_run_id()
    options = CSV_OPTIONS | {"header": "false"}
    parts = store.write(f"{name}_parts", df, run_id, fmt="csv", **options)
    n = store.spark.read.schema(df.schema).options(**READ_OPTIONS | {"header": "false"}, multiLine="true").csv(parts).count()
    header = io.StringIO()
    csv.writer(header, lineterminator="\n").writerow(df.columns)
    path = store.join_parts(parts, header.getvalue(), f"{name}/run={run_id}", f"{name}.csv")
    store.commit(run_id, [(name, path, n)])
    return path


def read_exported_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """An exported file as it was written: quoted empty fields are empty texts, bare ones NULL."""
    return spark.read.schema(schema).options(**READ_OPTIONS, multiLine="true").csv(path)
