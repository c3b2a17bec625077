"""Column expressions: date conversion, decodes, repairs and key folding."""

import datetime as dt

from pyspark.sql import functions as F

from starhouse import functions as fn
from starhouse.plans import silver as sv


def test_int_to_date_matches_calendar_parse_over_whole_range(spark):
    # Every 8-digit value in steps that hit all months and days, plus edges and invalid values.
    values = spark.range(9_990_000, 100_010_000, 9_973).select(F.col("id").cast("int").alias("v"))
    edges = spark.createDataFrame(
        [(v,) for v in [0, -1, -20240101, 2024011, 20240229, 20230229, 20241231, 20241301, 20240431, 10000101, 99991231, None]],
        "v int",
    )
    reference = F.when(F.col("v").between(10_000_000, 99_999_999), F.try_to_date(F.col("v").cast("string"), "yyyyMMdd"))
    for df in (values, edges):
        assert df.where(~fn.int_to_date("v").eqNullSafe(reference)).count() == 0


def test_decodes(spark):
    df = spark.createDataFrame([(" M",), ("M ",), ("s",), ("Female",), (None,), ("",), (" usa ",), ("Deutschland",)], "c string")
    got = df.select(
        "c",
        sv.marital_status_label("c").alias("marital"),
        sv.customer_gender_label("c").alias("gender"),
        sv.erp_gender_label("c").alias("erp_gender"),
        sv.country_label(F.col("c")).alias("country"),
    ).collect()
    by_value = {r.c: r for r in got}
    assert by_value[" M"].marital == "N/A" and by_value["M "].marital == "Married"
    assert by_value["s"].marital == "Single"
    assert by_value["Female"].gender == "N/A" and by_value["Female"].erp_gender == "Female"
    assert by_value[None].country == "N/A" and by_value[""].country == "N/A"
    assert by_value[" usa "].country == "United States" and by_value["Deutschland"].country == "Deutschland"


def test_repairs_read_raw_values(spark):
    df = spark.createDataFrame(
        [(50, 2, 0), (7, 2, None), (-7, 2, -10), (10, 0, None), (None, 2, -10), (20, 2, 10)], "s int, q int, p int"
    )
    got = [tuple(r) for r in df.select(fn.repaired_sales("s", "q", "p"), fn.repaired_price("s", "q", "p")).collect()]
    assert got == [(0, 25), (7, 3), (20, -3), (10, None), (20, None), (20, 10)]


def test_fold_and_prefix(spark):
    df = spark.createDataFrame([("nasCR1 ",), ("NASNASx",), ("cr-01",), (None,)], "c string")
    got = df.select(fn.fold_key("c"), fn.strip_prefix("c", "NAS"), fn.remove_char("c", "-")).collect()
    assert [tuple(r) for r in got] == [
        ("NASCR1", "CR1 ", "nasCR1 "),
        ("NASNASX", "NASx", "NASNASx"),
        ("CR-01", "cr-01", "cr01"),
        (None, None, None),
    ]


def test_not_after_uses_as_of_date(spark):
    df = spark.createDataFrame([(dt.date(2026, 7, 1),), (dt.date(2026, 7, 2),)], "d date")
    got = [r[0] for r in df.select(fn.not_after("d", dt.datetime(2026, 7, 1, 12, 0))).collect()]
    assert got == [dt.date(2026, 7, 1), None]


def test_as_of_stamp_ignores_session_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for tz in ("America/Los_Angeles", "Asia/Kolkata", "UTC"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            got = spark.range(1).select(fn.as_of_timestamp(dt.datetime(2026, 7, 1)).cast("string")).first()[0]
            assert got == "2026-07-01 00:00:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
