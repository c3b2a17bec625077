"""Grouping the registrations of one person. All people here are made up for the tests."""

import datetime as dt

import pytest

from starhouse.plans.registrations import DUPLICATE_CUSTOMERS_SQL, duplicate_customers, duplicate_customers_job
from tests.conftest import assert_same_rows, duck

BORN, OTHER = dt.date(1980, 5, 1), dt.date(1900, 1, 1)


def test_links_by_name_and_email_carry_over(spark):
    rows = [
        (1, "Ana", "Lopez", BORN, "ana@example.org"),
        (2, " ANNA", "lopez ", BORN, None),  # one more letter than 1
        (3, "Anka", "Lopez", BORN, "new@example.org"),  # one letter away from 2
        (4, "Anka", "Marin", BORN, "NEW@example.org "),  # new surname, e-mail of 3
        (5, "Ana", "Lopez", OTHER, "ana@example.org"),  # another birthdate
        (6, "Ana", "Lopez", None, "ana@example.org"),
        (7, None, "Lopez", BORN, "  "),
        (8, "", "Lopez", BORN, ""),
        (9, "Aan", "Lopes", BORN, None),  # letters swapped: two changes
        (10, "José", "Ruiz", OTHER, None),
        (11, "Jose", "Ruiz", OTHER, None),
    ]
    table = spark.createDataFrame(rows, "reg_id long, firstname string, lastname string, birthdate date, email string")
    got = {tuple(r) for r in duplicate_customers(table).collect()}
    assert got == {(1, 1, 4), (2, 1, 4), (3, 1, 4), (4, 1, 4), (10, 10, 2), (11, 10, 2)}


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_same_people_as_comparing_all_pairs(spark, request, folder):
    source = request.getfixturevalue(folder)
    assert_same_rows(duplicate_customers_job(spark, source), duck(source), DUPLICATE_CUSTOMERS_SQL)
