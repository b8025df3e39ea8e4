"""Answer keys survive a CSV round trip; cells render types as text."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from sqlmarker import jobs
from sqlmarker.functions.cells import stringify_rows
from sqlmarker.plans.execution import ResultStore, exact_sum, ordered_rows, run_statements

from tiny_school import write_school


def test_cells_render_types(spark):
    df = spark.createDataFrame(
        [(1, Decimal("18.0200"), dt.datetime(2020, 1, 2, 3, 4, 5), dt.datetime(2020, 1, 2, 3, 4, 5, 500000), None, "x")],
        "a bigint, b decimal(19,4), c timestamp_ntz, d timestamp_ntz, e string, a string",
    )
    cells = stringify_rows(df).first()["cells"]
    assert cells == ["1", "18.0200", "2020-01-02 03:04:05", "2020-01-02 03:04:05.5", None, "x"]


def test_positions_follow_result_order(spark, scratch):
    spark.range(0, 5000, numPartitions=7).selectExpr("id", "id % 13 AS m").createOrReplaceTempView("numbers")
    store = ResultStore(spark, f"{scratch}/store")
    run_statements(spark, spark.createDataFrame([("SELECT id FROM numbers ORDER BY m DESC, id",)], "statement string"), store)
    rows = ordered_rows(store).select(F.col("ordinal"), F.col("cells")[0].cast("long").alias("id")).collect()
    by_pos = [r.id for r in sorted(rows, key=lambda r: r.ordinal)]
    expected = sorted(range(5000), key=lambda i: (-(i % 13), i))
    assert by_pos == expected
    assert sorted(r.ordinal for r in rows) == list(range(1, 5001))


def test_build_answer_keys_summary(spark, tmp_path):
    school = write_school(spark, str(tmp_path / "school"))
    summary = {(r.assignment, r.question): (r.columns, r.row_count) for r in jobs.build_answer_keys(spark, school).collect()}
    assert summary[(1, 1)] == (["company_name", "city", "fax"], 4)
    assert summary[(1, 2)] == (["order_id", "freight"], 3)
    assert summary[(1, 3)] == (["contact_title"], 4)


def test_sums_of_hashes_are_exact_and_add_longs(spark):
    numbers = [2**63 - 1, 2**63 - 1, -(2**63), -1, 0, 2**32, 2**62 + 7, -(2**31) - 5, 2**63 - 2]
    total = spark.createDataFrame([(n,) for n in numbers], "n bigint").agg(exact_sum(F.col("n")).alias("total"))
    assert total.first()["total"] == sum(numbers) and total.dtypes == [("total", "decimal(38,0)")]
