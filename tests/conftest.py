"""Shared fixtures: a local Spark session, the test tables and a DuckDB comparison helper."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import SparkSession

# Folder holding the sf0.001, sf0.01 and sf0.1 table folders (and the 'odd' copy).
DATA_DIR = Path(os.environ["TEST_DATA_DIR"])
SOURCE_TABLES = [
    "crm_cust_info",
    "erp_cust_az12",
    "erp_loc_a101",
    "crm_prd_info",
    "erp_px_cat_g1v2",
    "crm_sales_details",
    "raw_extract_lines",
    "crm_cust_deliveries",
    "crm_registrations",
]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    root = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("starhouse-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.warehouse.dir", str(root / "spark-warehouse"))
        .config("spark.starhouse.warehouse.dir", str(root / "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(str(root / "checkpoints"))
    yield session


def table_dir(scale: str) -> str:
    return str(DATA_DIR / scale)


@pytest.fixture(scope="session")
def small_dir():
    return table_dir("sf0.001")


@pytest.fixture(scope="session")
def odd_dir():
    return table_dir("odd")


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in SOURCE_TABLES:
        path = Path(source_dir) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _canon(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return int(v) if v.is_integer() else round(v, 9)
    if hasattr(v, "item") and not isinstance(v, (list, tuple, dict)):  # numpy scalars
        try:
            return _canon(v.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day).isoformat(sep=" ")
    if hasattr(v, "to_pydatetime"):
        if str(v) == "NaT":
            return None
        return v.to_pydatetime().replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, (list, tuple)) or (hasattr(v, "tolist") and not isinstance(v, str)):
        return tuple(_canon(x) for x in (v.tolist() if hasattr(v, "tolist") else v))
    return v


def spark_rows(df) -> list[tuple]:
    return [tuple(_canon(x) for x in row) for row in df.collect()]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, [tuple(_canon(x) for x in row) for row in rel.fetchall()]


def assert_same_rows(df, con, sql: str):
    """The Spark result and the DuckDB reference hold the same columns and the same rows as multisets."""
    cols, expected = duck_rows(con, sql)
    assert df.columns == cols
    got = spark_rows(df)
    missing = Counter(expected) - Counter(got)
    extra = Counter(got) - Counter(expected)
    assert not missing and not extra, f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}"
