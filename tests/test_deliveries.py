"""Customer history across deliveries, and refreshes that refuse incomplete ones."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starhouse.plans import deliveries as dl
from starhouse.plans import guarded
from starhouse.schemas import BRONZE, BRONZE_TABLES
from starhouse.sources.tables import TableStore, read_source
from tests.conftest import assert_same_rows, duck

RAW = "delivery_date date, cst_id bigint, cst_key string, cst_firstname string, cst_lastname string, cst_marital_status string, cst_gndr string, cst_create_date date"
DAYS = [dt.date(2026, 1, 1), dt.date(2026, 2, 1), dt.date(2026, 3, 1), dt.date(2026, 4, 1)]


def _row(day, key, name="Ana"):
    return (DAYS[day], key, f"K{key}", name, "Lo", "M", None, None)


def test_new_changed_vanished_and_returned_customers(spark):
    # 1 only changes its padding; 2 is renamed and renamed back; 3 misses a delivery; 4 vanishes.
    rows = [_row(0, 1), _row(1, 1, " Ana "), _row(2, 1), _row(3, 1)]
    rows += [_row(0, 2), _row(1, 2, "Eva"), _row(2, 2), _row(3, 2)]
    rows += [_row(0, 3), _row(2, 3), _row(3, 3), _row(1, 4), _row(1, None)]
    got = {(r.cst_id, r.valid_from, r.valid_to, r.change) for r in dl.customer_changes(spark.createDataFrame(rows, RAW)).collect()}
    eve = [None] + [day - dt.timedelta(days=1) for day in DAYS[1:]]
    assert got == {
        (1, DAYS[0], None, "new"),
        (2, DAYS[0], eve[1], "new"), (2, DAYS[1], eve[2], "changed"), (2, DAYS[2], None, "changed"),
        (3, DAYS[0], eve[1], "new"), (3, DAYS[2], None, "returned"),
        (4, DAYS[1], eve[2], "new"),
    }


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_deliveries_taken_in_step_by_step_give_the_same_history(spark, tmp_path, request, folder):
    source = request.getfixturevalue(folder)
    deliveries, store = read_source(spark, source, "crm_cust_deliveries"), TableStore(spark, str(tmp_path))
    days = sorted(r[0] for r in deliveries.select("delivery_date").distinct().collect())
    steps = [days[:1], days[1:4], days[4:5], days[4:5], days[5:]]
    for step in steps:  # one of them comes twice
        out = dl.take_in_deliveries(store, deliveries.where(F.col("delivery_date").isin(step)))
    assert_same_rows(out.select(*dl.COLUMNS), duck(source), dl.DELIVERY_CHANGE_HISTORY_SQL)


def test_refused_and_failed_refreshes_change_no_table(spark, small_dir, tmp_path):
    silver, day = guarded.GuardedSilver(spark, str(tmp_path)), dt.datetime(2026, 6, 1)
    bronze = {table: read_source(spark, small_dir, table, BRONZE[table]) for table in BRONZE_TABLES}
    assert silver.refresh(bronze, day)[0]
    sizes = {table: df.count() for table, df in silver.tables().items()}

    assert not silver.refresh(bronze | {"erp_loc_a101": bronze["erp_loc_a101"].limit(3)}, day + dt.timedelta(days=1), run_number=7)[0]
    broken = bronze["crm_prd_info"].withColumn("prd_nm", F.raise_error(F.lit("unreadable")).cast("string"))
    with pytest.raises(Exception, match="unreadable"):
        silver.refresh(bronze | {"crm_prd_info": broken}, day + dt.timedelta(days=2))

    assert silver.accepted()[1] == day and {table: df.count() for table, df in silver.tables().items()} == sizes
    log = silver.store.read_log("audit", "load_log")
    assert "erp_loc_a101 has 3 rows" in log.where("status = 'refused' AND run_number = 7").first().error
    assert log.where("status = 'failed'").count() == len(BRONZE_TABLES)
