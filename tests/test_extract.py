"""Parsing delivered source lines into typed rows, with reasons for rejects."""

import datetime as dt
from functools import reduce

import pytest
from pyspark.sql import DataFrame

from starhouse.sources import extract as ex
from tests.conftest import table_dir


def lines(spark, file, texts):
    return spark.createDataFrame([(file, i + 1, t) for i, t in enumerate(texts)], "extract_file string, line_no long, line string")


def test_customer_lines(spark):
    # Made-up delivery lines, some deliberately damaged.
    texts = [
        "\ufeffcst_id,cst_key,cst_firstname,cst_lastname,cst_marital_status,cst_gndr,cst_create_date",
        "1,CR01, Ann ,Lee,M,F,2024-02-29",
        "",
        " 2 ,CR02,Bo,Ek,S,,\r",
        "3,CR03,\"Lee, Jr\",X,M,F,2024-01-01",
        "x4,CR04,Cy,Ng,M,F,2024-01-01",
        "5,CR05,Di,Oz,M,F,2023-02-29",
        "6,CR06," + "A" * 51 + ",Oz,M,F,2024-01-01",
        "99999999999999999999,CR07,Ed,Po,M,F,",
    ]
    parsed = ex.parse_source_file(lines(spark, "extract_001/source_crm/cust_info.csv", texts), "cust_info.csv")
    by_line = {r.line_no: r for r in parsed.collect()}
    assert 1 not in by_line and 3 not in by_line
    assert by_line[2].reason is None and by_line[2].cst_firstname == " Ann " and by_line[2].cst_create_date == dt.date(2024, 2, 29)
    assert by_line[4].reason is None and by_line[4].cst_id == 2 and by_line[4].cst_gndr is None and by_line[4].cst_create_date is None
    assert by_line[5].reason == "field_count"
    assert by_line[6].reason == "type"
    assert by_line[7].reason == "type"
    assert by_line[8].reason == "width"
    assert by_line[9].reason == "type"


def test_product_timestamps_accept_dates(spark):
    texts = [
        "prd_id,prd_key,prd_nm,prd_cost,prd_line,prd_start_dt,prd_end_dt",
        "1,AB-CD-X-1,Bar,5,M,2020-01-01 10:11:12,2020-09-29",
        "2,AB-CD-X-1,Bar,5,M,2020-01-01 25:00:00,",
    ]
    parsed = ex.parse_source_file(lines(spark, "e/source_crm/prd_info.csv", texts), "prd_info.csv")
    by_line = {r.line_no: r for r in parsed.collect()}
    assert by_line[2].prd_start_dt == dt.datetime(2020, 1, 1, 10, 11, 12)
    assert by_line[2].prd_end_dt == dt.datetime(2020, 9, 29)
    assert by_line[3].reason == "type"


def test_header_report(spark):
    df = lines(spark, "e/source_erp/LOC_A101.csv", ["\ufeffCID,CNTRY\r", "a,b", ""]).unionByName(
        lines(spark, "e/source_erp/CUST_AZ12.csv", ["cid,gen", "x,y,z"])
    )
    got = {r.extract_file: tuple(r)[1:] for r in ex.header_report(df).collect()}
    assert got == {"e/source_erp/LOC_A101.csv": (2, 1, True), "e/source_erp/CUST_AZ12.csv": (1, 0, False)}


def test_delivery_files_round_trip(spark, tmp_path):
    """Source lines written out as files and read back keep their text and line numbers."""
    from tests.conftest import table_dir

    table = spark.read.parquet(f"{table_dir('sf0.001')}/raw_extract_lines.parquet")
    by_file = {}
    for r in table.collect():
        by_file.setdefault(r.extract_file, {})[r.line_no] = r.line
    for name, lines in by_file.items():
        path = tmp_path / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(("\n".join(lines[i] for i in sorted(lines)) + "\n").encode("utf-8"))
    read = ex.read_delivery_files(spark, str(tmp_path))
    got = {(r.extract_file.split(str(tmp_path) + "/", 1)[1], r.line_no, r.line) for r in read.collect()}
    # The text reader drops a byte-order mark at the start of a file.
    want = {(r.extract_file, r.line_no, r.line.removeprefix(ex.BOM) if r.line_no == 1 else r.line) for r in table.collect()}
    assert got == want


def test_delivery_files_split_into_chunks(spark, tmp_path):
    """A file read in several splits still numbers its lines 1..n in order."""
    path = tmp_path / "d" / "source_crm" / "sales_details.csv"
    path.parent.mkdir(parents=True)
    # Made-up lines, long enough to span several small splits.
    lines = [f"SO{i:08d},PK-{i % 7},{i},20240101,20240102,20240103,{i % 50},1,{i % 50}" for i in range(20000)]
    path.write_text("\n".join(lines) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        read = ex.read_delivery_files(spark, str(tmp_path))
        got = {r.line_no: r.line for r in read.collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == {i + 1: line for i, line in enumerate(lines)}


def test_csv_ingest_file_with_reject_limit(spark, tmp_path):
    from starhouse.schemas import BRONZE

    # Made-up location file; one line has a quoted comma and is rejected.
    path = tmp_path / "LOC_A101.csv"
    path.write_text("\ufeffCID,CNTRY\nCR-1,DE\n\nCR-2,\"Bonn, DE\"\nCR-3, usa \n")
    with pytest.raises(ex.RejectLimitExceeded):
        ex.csv_ingest_file(spark, str(path), BRONZE["erp_loc_a101"])
    rows = ex.csv_ingest_file(spark, str(path), BRONZE["erp_loc_a101"], max_errors=1).collect()
    assert sorted(tuple(r) for r in rows) == [("CR-1", "DE"), ("CR-3", " usa ")]


def test_quarantine_agrees_with_the_parser_in_one_scan(spark):
    lines = spark.read.parquet(f"{table_dir('odd')}/raw_extract_lines.parquet")
    got = ex.quarantine(lines)
    want = reduce(
        DataFrame.unionByName, [ex.rejected_lines(ex.parse_source_file(lines, file)) for file in ex.SOURCE_FILES]
    )
    assert got.count() > 0 and got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
    assert got._jdf.queryExecution().optimizedPlan().toString().count("Relation [") == 1
