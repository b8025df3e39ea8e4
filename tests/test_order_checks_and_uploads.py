"""Order checks that warn or raise, amounts of any price, and the maintained table of latest uploads."""

import datetime as dt
from decimal import Decimal
from fractions import Fraction

import pytest

import tiny_school
from sqlmarker import jobs
from sqlmarker.operators import quality, relational
from sqlmarker.plans import upload_table
from sqlmarker.plans.submissions import latest_submissions


def test_checks_warn_or_raise_as_configured(spark, scratch):
    school = tiny_school.write_school(spark, f"{scratch}/school")
    with pytest.warns(UserWarning, match="lines_bad_quantity: 1 of 4"):
        report = {r.check: (r.bad, r.total) for r in jobs.validate_order_tables(spark, school).collect()}
    assert report == {
        "orders_unknown_customer": (0, 3),
        "orders_null_customer": (1, 3),
        "orders_unknown_shipper": (1, 3),
        "orders_shipped_before_ordered": (0, 3),
        "lines_unknown_order": (0, 4),
        "lines_unknown_product": (0, 4),
        "lines_bad_quantity": (1, 4),
        "repeated_rows": (1, 12),
    }
    with pytest.warns(UserWarning), pytest.raises(quality.CheckFailed, match="orders_unknown_shipper: 1 of 3"):
        jobs.validate_order_tables(spark, school, fail_on=("orders_unknown_shipper",))


def test_checks_of_empty_tables(spark):
    schemas = ("CUSTOMER", "SHIPPER", "PRODUCT", "ORDER_HEADER", "ORDER_DETAIL")
    tables = [spark.createDataFrame([], getattr(tiny_school, f"{name}_SCHEMA")) for name in schemas]
    assert sorted(map(tuple, quality.validate_order_tables(*tables).collect())) == sorted((check, 0, 0) for check in quality.CHECKS)


@pytest.mark.parametrize("price", ["0.0001", "999999.9999", "123456789.1234", "999999999999999.9999"])
def test_discount_product_of_any_price(spark, price):
    lines = [(10, 1, Decimal(price), 2_147_483_647, Decimal("0.15")), (10, 2, Decimal("18.5000"), -3, Decimal("0.05"))]
    details = spark.createDataFrame(lines, tiny_school.ORDER_DETAIL_SCHEMA)
    headers = spark.createDataFrame(tiny_school.ORDER_HEADERS, tiny_school.ORDER_HEADER_SCHEMA)
    [row] = relational.order_discount_product(details, headers).collect()
    exact = sum(Fraction(p) * Fraction(p) * Fraction(d) * q for _, _, p, q, d in lines)
    assert row.amount == pytest.approx(float(exact), rel=1e-15)


def uploads(spark, *rows):
    """Made-up uploads of empty files: (id, assignment, file name, day)."""
    return spark.createDataFrame(
        [(i, a, name, dt.datetime(2025, 2, day), bytearray(b"")) for i, a, name, day in rows], tiny_school.SUBMISSION_SCHEMA
    )


def test_new_uploads_change_only_their_buckets(spark, scratch):
    folder = f"{scratch}/latest"
    first = [(1, 1, "ana_a.sql", 3), (2, 1, "ana_b.sql", 5), (3, 1, "bo_a.sql", 4), (4, 2, "ana_a.sql", 4), (5, 1, ".hidden_x", 4), (6, 1, "nobody", 4)]
    # An earlier file that arrives late, a later one, and one that is known already.
    second = [(7, 1, "ana_c.sql", 4), (8, 2, "ana_d.sql", 9), (3, 1, "bo_a.sql", 4)]

    def table():
        return sorted(map(tuple, upload_table.read_latest(spark, folder).collect()))

    assert table() == []
    assert upload_table.upsert_uploads(spark, uploads(spark, *first, first[0]), folder) == 3
    assert table() == sorted(map(tuple, latest_submissions(uploads(spark, *first)).collect()))
    assert upload_table.upsert_uploads(spark, uploads(spark, *first), folder) == 0
    assert upload_table.upsert_uploads(spark, uploads(spark, *second), folder) == 2
    expected = sorted(map(tuple, latest_submissions(uploads(spark, *first, *second)).collect()))
    assert table() == expected
    assert upload_table.upsert_uploads(spark, uploads(spark, *second), folder) == 0
    # Folders of a run that stopped before it was recorded are not read.
    uploads(spark, (9, 1, "bo_z.sql", 20)).selectExpr("*", "0 AS bucket").write.parquet(f"{folder}/latest/run=stopped")
    assert table() == expected


def test_order_lines_are_dealt_out_in_parts_of_bounded_size(spark, monkeypatch):
    lines = spark.range(1000).selectExpr("id AS order_id", "id % 7 AS product_id", "1.0 AS unit_price", "1 AS quantity", "0.0 AS discount")
    usual = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert quality.line_partitions(lines) == usual
    monkeypatch.setattr(quality, "LINES_PER_TASK", 2)
    assert quality.line_partitions(lines) == max(usual, 500)
    tagged = quality.quarantine_order_lines(lines, lines, lines)
    assert tagged.where("reason IS NULL").count() == 1000
