"""Each report against its reference SQL run on DuckDB over the same files."""

import os

import duckdb
import pytest

from revlens import jobs
from revlens.reference_sql import reference_sql
from revlens.sources.schema import TABLES

SQL = reference_sql()


def duck_rows(folder: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rows = con.execute(sql).fetchall()
    cols = [c[0] for c in con.description]
    return cols, rows


def key(row):
    return tuple((v is None, str(v)) for v in row)


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, name, folder_name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder_name)
    cols, want = duck_rows(folder, SQL[name])
    df = getattr(jobs, name)(spark, folder)
    assert df.columns == cols
    got = [tuple(r) for r in df.collect()]
    assert sorted(got, key=key) == sorted(want, key=key)
