"""Times without a zone are subtracted as they are written, whatever zone the session has."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sqlmarker.functions.times import micros_between, start_of_hour
from sqlmarker.operators.reporting import shipper_performance


@pytest.fixture()
def berlin(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


def test_clock_changes_do_not_count(berlin):
    # The clocks went from 2:00 to 3:00 on 2021-03-28.
    times = [
        (dt.datetime(2021, 3, 27, 12), dt.datetime(2021, 3, 28, 12)),
        (dt.datetime(2021, 3, 28, 2, 30, 1, 5), dt.datetime(2021, 3, 28, 1, 59, 59)),
        (dt.datetime(2020, 1, 1), None),
    ]
    rows = berlin.createDataFrame(times, "a timestamp_ntz, b timestamp_ntz")
    found = rows.select(micros_between(F.col("a"), F.col("b")).alias("m"), start_of_hour(F.col("a")).alias("h")).collect()
    assert [row.m for row in found] == [None if b is None else (b - a) // dt.timedelta(microseconds=1) for a, b in times]
    assert [row.h for row in found] == [a.replace(minute=0, second=0, microsecond=0) for a, _ in times]


def test_a_day_to_ship_is_one_day(berlin):
    day, next_day = dt.datetime(2021, 3, 27, 12), dt.datetime(2021, 3, 28, 12)
    heads = berlin.createDataFrame(
        [(1, 2, day, next_day, next_day)],
        "order_id bigint, ship_via bigint, order_date timestamp_ntz, shipped_date timestamp_ntz, required_date timestamp_ntz",
    )
    shippers = berlin.createDataFrame([(2, "Swift")], "shipper_id bigint, company_name string")
    assert [tuple(row) for row in shipper_performance(heads, shippers).collect()] == [(2, "Swift", 1, 1.0, 0.0)]
