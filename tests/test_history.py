"""Versions valid on a day, margins, cohorts and baskets on hand-made rows."""

import datetime as dt

from pyspark.sql import functions as F

from starhouse.operators.versions import attach_valid_version
from starhouse.plans import behaviour, history
from starhouse.schemas import GOLD, SILVER

D = dt.date.fromisoformat
T = dt.datetime.fromisoformat
STAMP = T("2026-07-01")


def sale(order="O", product="P", customer=1, day=None, amount=10, quantity=1, price=10):
    return order, product, customer, day and D(day), None, None, amount, quantity, price, STAMP


def test_version_valid_on_a_day(spark):
    versions = spark.createDataFrame(
        [
            ("a", T("2024-01-10T08:00:00"), 5),
            ("a", T("2024-01-10T09:00:00"), 6),
            ("a", T("2024-02-01T00:00:00"), 8),
            ("a", T("2024-02-01T00:00:00"), 7),
            ("b", None, 2),
            ("b", None, 1),
            ("b", T("2024-01-01T00:00:00"), 3),
            (None, T("2024-01-01T00:00:00"), 9),
        ],
        "k string, since timestamp_ntz, id bigint",
    )
    expected = [
        ("a", "2024-01-09", 5),  # before all starts: the earliest
        ("a", "2024-01-10", 6),  # the latest start of the day
        ("a", "2024-01-31", 6),
        ("a", "2024-02-01", 7),  # equal starts: the smallest number
        ("a", None, 7),
        ("b", "2023-12-31", 1),
        ("b", "2024-01-01", 3),
        ("c", "2024-01-01", None),
        (None, "2024-01-01", None),
    ]
    asked = spark.createDataFrame([(k, d and D(d), n) for k, d, n in expected * 2], "key string, day date, want bigint")
    got = attach_valid_version(asked, F.col("key"), F.col("day"), versions, "k", "since", "id").collect()
    assert len(got) == 2 * len(expected)
    assert all(r.id == r.want for r in got), got


def test_margin_uses_the_cost_of_the_order_date(spark):
    def version(key, start, cost):
        return key, key, "P", "n", "c", "cat", "sub", "m", cost, "line", T(start)

    products = spark.createDataFrame(
        [version(1, "2024-01-01", 4), version(2, "2024-02-01", 0), version(3, "2024-03-01", 6)], GOLD["dim_products"]
    )
    sales = spark.createDataFrame(
        [
            sale(day="2024-01-05", amount=10, quantity=2),
            sale(day="2024-01-06", amount=None, quantity=2),
            sale(product="p ", day="2024-02-05"),
            sale(product="other", day="2024-02-05"),
        ],
        SILVER["crm_sales_details"],
    )
    got = {r.product_key: (r.order_lines, r.sales_amount, r.cost_amount, r.margin) for r in history.product_margin(sales, products).collect()}
    assert got == {1: (2, 10, 8, 2), 2: (1, 10, None, None), None: (1, 10, None, None)}


def test_cohorts_follow_customers_from_their_first_month(spark):
    sales = spark.createDataFrame(
        [
            sale(customer=1, day="2024-01-31"),
            sale(customer=1, day="2024-03-01", amount=None),
            sale(customer=1, day="2024-03-02", amount=7),
            sale(customer=2, day="2024-01-01"),
            sale(customer=2, day="1800-01-01"),  # a typing error, left out
            sale(customer=None, day="2024-01-01"),
            sale(customer=3, day=None),
        ],
        SILVER["crm_sales_details"],
    )
    got = [tuple(r) for r in behaviour.customer_retention_cohorts(sales).orderBy("months_since").collect()]
    assert got == [(D("2024-01-01"), 0, 2, 2, 1.0, 20), (D("2024-01-01"), 2, 2, 1, 0.5, 7)]


def test_companions_count_each_order_once(spark):
    lines = [("1", "a"), ("1", "A "), ("1", "b"), ("2", "a"), ("2", "b"), ("2", "c"), ("3", "a"), ("4", "d"), (None, "a"), ("1", None)]
    sales = spark.createDataFrame(lines, "sls_ord_num string, sls_prd_key string")
    got = sorted(tuple(r) for r in behaviour.products_bought_together(sales, companions=1).collect())
    assert got == [("A", 1, "B", 2, 2 / 3), ("B", 1, "A", 2, 1.0), ("C", 1, "A", 1, 1.0)]


def test_backlog_of_hand_made_lines(spark):
    day = lambda d: dt.date(2026, 1, d)
    rows = [
        (day(1), day(4), day(2), 10),  # waits three days, overdue on the third
        (day(2), day(2), day(1), 5),  # shipped at once
        (day(2), day(3), None, None),
        (day(5), day(4), day(6), 99),  # shipped before it was ordered
        (None, day(9), day(9), 99),
        (day(6), day(7), day(1), 7),  # due before it was ordered
    ]
    sales = spark.createDataFrame(rows, "sls_order_dt date, sls_ship_dt date, sls_due_dt date, sls_sales int")
    got = [tuple(r)[1:] for r in behaviour.order_backlog(sales).orderBy("day").collect()]
    assert got == [(1, 0, 1, 10, 0), (2, 1, 2, 10, 0), (0, 1, 1, 10, 1), (0, 1, 0, 0, 0), (0, 0, 0, 0, 0), (1, 0, 1, 7, 1), (0, 1, 0, 0, 0)]
    assert behaviour.order_backlog(sales.limit(0)).count() == 0


def test_backlog_leaves_out_lines_without_plausible_dates(spark):
    day = lambda d: dt.date(2026, 1, d)
    good = (day(1), day(2), dt.date(1800, 1, 1), 3)  # no plausible due date: never overdue
    rows = [
        good,
        good,  # repeated lines count each time
        (day(1), None, day(1), 99),
        (None, None, None, None),
        (dt.date(1800, 1, 1), day(2), day(1), 99),
        (day(1), dt.date(2050, 1, 2), day(1), 99),
    ]
    sales = spark.createDataFrame(rows, "sls_order_dt date, sls_ship_dt date, sls_due_dt date, sls_sales int")
    got = [tuple(r) for r in behaviour.order_backlog(sales).orderBy("day").collect()]
    assert got == [(day(1), 2, 0, 2, 6, 0), (day(2), 0, 2, 0, 0, 0)]
