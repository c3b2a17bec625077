"""Customer segments: measures by hand, groups against many plain k-means runs."""

import datetime as dt

import numpy as np

from starhouse.plans.segments import MEASURES, customer_measures, customer_segments, customer_segments_job

AS_OF = dt.datetime(2026, 7, 1)


def test_measures_leave_out_lines_without_customer_or_valid_date(spark):
    day = dt.date(2026, 6, 21)
    rows = [("A", 1, day, 10), ("A", 1, day, 10), (None, 1, dt.date(2020, 1, 1), None), ("B", 1, dt.date(2026, 7, 2), 99)]
    rows += [("C", None, day, 5), ("D", 2, None, 5), ("E", 3, dt.date(1899, 12, 31), 5), ("F", 4, AS_OF.date(), None)]
    sales = spark.createDataFrame(rows, "sls_ord_num string, sls_cust_id long, sls_order_dt date, sls_sales int")
    assert {tuple(r) for r in customer_measures(sales, AS_OF).collect()} == {(1, 10, 1, 20), (4, 0, 1, 0)}


def test_few_or_no_customers(spark):
    layout = "customer_id long, days_since_order int, orders long, sales_amount long"
    assert customer_segments(spark.createDataFrame([], layout)).count() == 0
    some = spark.createDataFrame([(1, 5, 1, 10), (2, 5, 1, 10), (3, 5, 1, 900)], layout)
    assert {r.customer_id: r.segment for r in customer_segments(some).collect()} == {1: 2, 2: 2, 3: 1}


def _means(x, label):
    return np.array([x[label == k].mean(axis=0) for k in np.unique(label)])


def _nearest(x, centres):
    return ((x[:, None] - centres[None]) ** 2).sum(axis=2)


def test_segments_are_close_to_the_best_grouping(spark, small_dir):
    got = customer_segments_job(spark, small_dir).toPandas().sort_values("customer_id")
    again = customer_segments_job(spark, small_dir).toPandas().sort_values("customer_id")
    assert (got.segment.values == again.segment.values).all() and set(got.segment) == {1, 2, 3, 4, 5}
    assert got.groupby("segment").sales_amount.mean().is_monotonic_decreasing

    x = np.log1p(got[MEASURES].clip(lower=0).to_numpy(dtype=float))
    x = (x - x.mean(axis=0)) / x.std(axis=0)
    own = _nearest(x, _means(x, got.segment.values))
    cost = own[np.arange(len(x)), got.segment.values - 1].sum()
    assert (own.argmin(axis=1) != got.segment.values - 1).mean() <= 0.01

    rng, best = np.random.default_rng(1), np.inf
    for _ in range(60):
        centres = x[rng.choice(len(x), 5, replace=False)]
        for _ in range(60):
            centres = _means(x, _nearest(x, centres).argmin(axis=1))
        best = min(best, _nearest(x, centres).min(axis=1).sum())
    assert cost <= 1.05 * best
