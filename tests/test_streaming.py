"""Streaming loads over several deliveries, one file per micro-batch, against the batch results."""

import shutil
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from starhouse.config import resolve_as_of
from starhouse.plans import gold
from starhouse.plans import silver as sv
from starhouse.plans.bronze import extract_lines
from starhouse.sources import extract as ex
from starhouse.sources.tables import read_source
from starhouse.streaming import customers, extracts, sales
from tests.conftest import table_dir

TABLES = ["crm_sales_details", "crm_cust_info", "raw_extract_lines"]


@pytest.fixture(scope="module")
def deliveries(tmp_path_factory):
    """The small tables split into four delivery files each (customers in reverse order)."""
    folder = tmp_path_factory.mktemp("landing")
    for name in TABLES:
        table = pq.read_table(f"{table_dir('sf0.001')}/{name}.parquet")
        if name == "crm_cust_info":
            table = table.take(list(range(table.num_rows - 1, -1, -1)))
        step = -(-table.num_rows // 4)
        for i in range(4):
            pq.write_table(table.slice(i * step, step), folder / f"{name}-{i:03d}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def folders(tmp_path_factory, deliveries):
    """The small tables as folders of part files, the form in which Spark writes them."""
    root = tmp_path_factory.mktemp("folders")
    for name in ("crm_prd_info", "erp_cust_az12", "erp_loc_a101", "erp_px_cat_g1v2"):
        shutil.copy(f"{table_dir('sf0.001')}/{name}.parquet", root)
    for name in TABLES:
        (root / f"{name}.parquet").mkdir()
        for i in range(4):
            shutil.copy(f"{deliveries}/{name}-{i:03d}.parquet", root / f"{name}.parquet" / f"part-{i:03d}.parquet")
    return str(root)


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_sales_stream_equals_batch_silver(spark, deliveries):
    got = sales.sales_stream_to_silver_job(spark, deliveries, max_files_per_trigger=1)
    want = sv.build_silver("crm_sales_details", read_source(spark, table_dir("sf0.001"), "crm_sales_details"), resolve_as_of(spark))
    assert same(got, want)


def test_restart_after_stop_inside_a_later_batch(spark, deliveries):
    got = sales.sales_stream_restart_job(
        spark, deliveries, interrupt_file="crm_sales_details-002", max_files_per_trigger=1
    )
    want = sv.build_silver("crm_sales_details", read_source(spark, table_dir("sf0.001"), "crm_sales_details"), resolve_as_of(spark))
    assert got.count() == want.count()
    assert same(got, want)


def test_latest_customers_independent_of_arrival_order(spark, deliveries):
    got = customers.customer_latest_stream_job(spark, deliveries, max_files_per_trigger=1)
    want = sv.build_silver("crm_cust_info", read_source(spark, table_dir("sf0.001"), "crm_cust_info"), resolve_as_of(spark))
    assert same(got, want)


def test_extract_stream_matches_batch_parse(spark, deliveries):
    got = {r.table_name: r.row_count for r in extracts.extract_stream_ingest_job(spark, deliveries, max_files_per_trigger=1).collect()}
    lines = extract_lines(spark, table_dir("sf0.001"))
    want = {t: ex.csv_ingest(lines, f).count() for f, t in ex.SOURCE_FILES.items()}
    want["rejected_lines"] = ex.quarantine(lines).count()
    assert got == want


def test_streams_resume_in_given_folders(spark, deliveries, tmp_path):
    """A second call with the same folders adds only the deliveries that came in between."""
    landing = tmp_path / "landing"
    landing.mkdir()
    jobs = {
        "sales": (sales.sales_stream_to_silver_job, "crm_sales_details"),
        "customers": (customers.customer_latest_stream_job, "crm_cust_info"),
    }
    for part in ("00[01]", "00[23]"):
        for file in Path(deliveries).glob(f"*-{part}.parquet"):
            shutil.copy(file, landing)
        got = {
            name: job(spark, str(landing), sink=str(tmp_path / name), checkpoint=str(tmp_path / f"{name}-progress"))
            for name, (job, _) in jobs.items()
        }
    for name, (_, table) in jobs.items():
        assert same(got[name], sv.build_silver(table, read_source(spark, table_dir("sf0.001"), table), resolve_as_of(spark)))


def test_customers_survive_a_new_checkpoint_and_a_repeated_batch(spark, deliveries, tmp_path):
    sink, first, again = str(tmp_path / "table"), tmp_path / "first", str(tmp_path / "again")
    want = customers.customer_latest_stream_job(spark, deliveries, sink=sink, checkpoint=str(first), max_files_per_trigger=2)
    # As after a stop between a batch's write and the note that it is done: the batch runs again.
    for note in (first / "progress" / "commits").glob("*1*"):
        note.unlink()
    assert same(customers.customer_latest_stream_job(spark, deliveries, sink=sink, checkpoint=str(first)), want)
    assert same(customers.customer_latest_stream_job(spark, deliveries, sink=sink, checkpoint=again), want)


def test_restart_drill_stops_on_a_single_row(spark, tmp_path):
    pq.write_table(pq.read_table(f"{table_dir('sf0.001')}/crm_sales_details.parquet").slice(0, 1), tmp_path / "crm_sales_details.parquet")
    assert sales.sales_stream_restart_job(spark, str(tmp_path)).count() == 1


def test_resumed_fact_stream_keeps_its_keys(spark, deliveries, tmp_path):
    """A customer who arrives between two runs shifts the numbers of the dimension, not those of the stream."""
    landing, folders = tmp_path / "landing", {"sink": str(tmp_path / "fact"), "checkpoint": str(tmp_path / "progress")}
    landing.mkdir()
    for name in ("crm_cust_info", "crm_prd_info", "erp_cust_az12", "erp_loc_a101", "erp_px_cat_g1v2"):
        shutil.copy(f"{table_dir('sf0.001')}/{name}.parquet", landing)
    for part, more in (("00[01]", False), ("00[23]", True)):
        for file in Path(deliveries).glob(f"crm_sales_details-{part}.parquet"):
            shutil.copy(file, landing)
        if more:
            customers_now = pq.read_table(landing / "crm_cust_info.parquet")
            first = customers_now.slice(0, 1)
            first = first.set_column(0, first.schema.field(0), [[-5]])
            (landing / "crm_cust_info.parquet").unlink()
            pq.write_table(pa.concat_tables([first, customers_now]), landing / "crm_cust_info.parquet")
        got = sales.fact_sales_stream_job(spark, str(landing), **folders)
    silver = sv.build_silver("crm_sales_details", read_source(spark, table_dir("sf0.001"), "crm_sales_details"), resolve_as_of(spark))
    named = {side: spark.table(f"gold.fact_sales_stream_{side}") for side in ("products", "customers")}
    assert same(got, gold.fact_sales(silver, named["products"], named["customers"]))
    assert same(got, spark.table("gold.fact_sales_stream"))
    assert named["customers"].where("customer_id = -5").isEmpty()


def test_latest_customers_from_a_folder_of_part_files(spark, folders):
    want = sv.build_silver("crm_cust_info", read_source(spark, table_dir("sf0.001"), "crm_cust_info"), resolve_as_of(spark))
    assert same(customers.customer_latest_stream_job(spark, folders), want)


def test_extract_lines_from_a_folder_of_part_files(spark, folders, deliveries):
    got, want = (extracts.extract_stream_ingest_job(spark, source) for source in (folders, deliveries))
    assert same(got, want) and not got.where("row_count > 0").isEmpty()


def test_fact_stream_from_a_folder_of_part_files(spark, folders):
    assert same(sales.fact_sales_stream_job(spark, folders), gold.fact_sales_job(spark, table_dir("sf0.001")))


def test_restart_drill_on_a_folder_of_part_files(spark, folders):
    want = sv.build_silver("crm_sales_details", read_source(spark, table_dir("sf0.001"), "crm_sales_details"), resolve_as_of(spark))
    assert same(sales.sales_stream_restart_job(spark, folders, max_files_per_trigger=2), want)


def test_sales_stream_from_a_folder_of_part_files(spark, folders):
    want = sv.build_silver("crm_sales_details", read_source(spark, table_dir("sf0.001"), "crm_sales_details"), resolve_as_of(spark))
    assert same(sales.sales_stream_to_silver_job(spark, folders), want)
