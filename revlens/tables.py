"""The five-table model bundle and its readers."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .sources.schema import TABLES, conform_schema

# Rows whose keys a task can keep in memory beside other tasks.
ROWS_PER_TASK = 2**20


class Tables:
    """The five tables as DataFrames.

    Each table is given either as a DataFrame or as a zero-argument loader
    that is called on first use, so a report only opens the tables it reads.

    ``usage_marks`` are the :func:`shared_keys` of all usage, if several
    reports are to use them; without them each report finds its own.
    """

    usage_marks: DataFrame | None = None

    def __init__(self, **tables: DataFrame | Callable[[], DataFrame]):
        missing = set(TABLES) - set(tables)
        if missing:
            raise ValueError(f"missing tables: {sorted(missing)}")
        self._sources = dict(tables)
        self._frames: dict[str, DataFrame] = {}

    def get(self, name: str) -> DataFrame:
        if name not in self._frames:
            src = self._sources[name]
            self._frames[name] = src if isinstance(src, DataFrame) else src()
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLES:
            raise AttributeError(name)
        return self.get(name)

    def items(self):
        return [(n, self.get(n)) for n in TABLES]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table in its declared schema from ``<root>/<name>.parquet``."""
    return conform_schema(spark.read.parquet(table_path(root, name)), name)


def read_tables(spark: SparkSession, root: str) -> Tables:
    """The five tables under ``root``, each opened when first used."""
    return Tables(**{n: (lambda n=n: read_table(spark, root, n)) for n in TABLES})


def distinct_usage(usage: DataFrame, *columns: str) -> DataFrame:
    """Usage rows with each usage_id once.

    Rows sharing a usage_id are exact copies, so a distinct over the
    projected columns keeps exactly one of each. Projecting first means only
    the needed columns are shuffled. The rows are hash-partitioned on
    usage_id, which spreads evenly even when one subscription holds a large
    share; the distinct is then a hash aggregate that runs after the
    exchange, in parallel, instead of a map-side pass over nearly unique keys
    (copies seldom share an input split, so that pass removes almost nothing).
    """
    cols = ["usage_id", *[c for c in columns if c != "usage_id"]]
    return usage.select(*cols).repartition("usage_id").distinct()


def distinct_tickets(tickets: DataFrame, *columns: str) -> DataFrame:
    """Tickets with each ticket_id once (repeats are exact copies).

    Same plan as :func:`distinct_usage`: hash-partition on ticket_id, then a
    distinct over the projected columns.
    """
    cols = ["ticket_id", *[c for c in columns if c != "ticket_id"]]
    return tickets.select(*cols).repartition("ticket_id").distinct()


def deal_out(df: DataFrame, *columns: str, rows: int | None = None) -> DataFrame:
    """The rows of ``df`` dealt out by ``columns``, about ``ROWS_PER_TASK`` to a task.

    A session's number of shuffle partitions is fixed, so with it the keys that
    one task keeps in memory would grow with the table. It is only the least
    number of tasks here. Keys and hashes compress so well that Spark would
    merge partitions chosen by size. ``rows`` saves counting ``df``.
    """
    rows = df.count() if rows is None else rows
    least = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(least, -(-rows // ROWS_PER_TASK)), *columns)


def join_by_rows(records: DataFrame, parents: DataFrame, key: str, record_id: str, stored: DataFrame) -> DataFrame:
    """``records``, without their id, joined with the parent that their ``key`` names: about ``ROWS_PER_TASK`` records to a task.

    Where the session's shuffles have enough tasks for that, Spark plans the
    join and splits busy keys. With fewer tasks it would have to sort more rows
    than fit in memory, so both sides are dealt out here. A parent with more
    records than a task takes is copied, and its records are spread over
    the copies by ``record_id``. Records are counted by groups of about a
    thousandth of a task, so hardly any other parents are copied with it.
    ``stored`` has the rows that ``records`` are made of and is quicker to count.
    """
    rows = stored.count()
    if rows <= ROWS_PER_TASK * int(records.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return records.drop(record_id).join(parents, key)
    group = F.pmod(F.xxhash64(key), F.lit(1000 * rows // ROWS_PER_TASK))
    counts = stored.where(F.col(key).isNotNull()).groupBy(group.alias("_group")).count()
    busy = counts.where(F.col("count") > ROWS_PER_TASK).collect()
    keys = [key]
    if busy:
        copies = -(-max(r["count"] for r in busy) // ROWS_PER_TASK)
        is_busy = group.isin([r["_group"] for r in busy])
        records = records.withColumn("_copy", F.when(is_busy, F.pmod(F.xxhash64(record_id), F.lit(copies))).otherwise(F.lit(0)))
        numbers = F.when(is_busy, F.sequence(F.lit(0), F.lit(copies - 1))).otherwise(F.array(F.lit(0))).cast("array<bigint>")
        parents = parents.withColumn("_copy", F.explode(numbers))
        keys.append("_copy")
    rows = max(rows, parents.count())
    dealt = deal_out(parents, *keys, rows=rows).hint("shuffle_hash")
    return deal_out(records.drop(record_id), *keys, rows=rows).join(dealt, keys).drop("_copy")


def _bits(hashed: Column) -> Column:
    """Three of a word's 64 bits, chosen by a hash."""
    places = (F.shiftrightunsigned(hashed, n).bitwiseAND(F.lit(63)).cast("int") for n in (0, 6, 12))
    return reduce(Column.bitwiseOR, (F.call_function("shiftleft", F.lit(1).cast("bigint"), place) for place in places))


def shared_keys(df: DataFrame, key: str) -> DataFrame:
    """Marks for the keys that more than one row of ``df`` has: at most 2**20 words of 64 bits, however many keys there are.

    Only hashes of the keys are shuffled. The hash chooses a key's word and
    three bits of it, so that few other keys have all their bits set.
    """
    hashes = df.where(F.col(key).isNotNull()).select(F.xxhash64(key).alias("_hash"))
    repeated = deal_out(hashes, "_hash", rows=df.count()).groupBy("_hash").count().where(F.col("count") > 1)
    return repeated.groupBy(F.shiftrightunsigned("_hash", 44).alias("_word")).agg(F.bit_or(_bits(F.col("_hash"))).alias("_bits"))


def split_by_shared_key(df: DataFrame, key: str, marks: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """(rows whose key no other row has, the other rows), told apart without a shuffle of ``df``.

    Keys can have the same mark, so some rows of the second part may be alone
    under their key; a row of the first part always is. Rows without a key are
    in the second part.
    """
    marks = shared_keys(df, key) if marks is None else marks
    hashed = F.xxhash64(key)
    marked = df.withColumn("_word", F.shiftrightunsigned(hashed, 44)).join(F.broadcast(marks), "_word", "left")
    own = _bits(hashed)
    shared = F.col(key).isNull() | (F.coalesce("_bits", F.lit(0)).bitwiseAND(own) == own)
    return marked.where(~shared).select(*df.columns), marked.where(shared).select(*df.columns)


def distinct_by_key(df: DataFrame, key: str, marks: DataFrame | None = None) -> DataFrame:
    """The distinct rows of ``df``. Only rows that share their ``key`` with others are shuffled and compared.

    ``marks`` may come from a table that has more rows than ``df``.
    """
    single, shared = split_by_shared_key(df, key, marks)
    return single.unionAll(shared.distinct())
