"""Merging order headers never takes an unreadable record of earlier merges for an empty table."""

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from sqlmarker.operators.quality import merge_order_headers


def test_an_unreadable_merge_record_is_an_error(spark, tmp_path):
    heads = spark.createDataFrame(
        [(1, "A", 1, None, None, 1, None, "X")],
        "order_id bigint, customer_id string, employee_id bigint, order_date timestamp_ntz, shipped_date timestamp_ntz, "
        "ship_via bigint, freight decimal(19,4), ship_country string",
    )
    assert merge_order_headers(spark, heads, str(tmp_path / "new")).count() == 1
    broken = tmp_path / "merged" / "ptr_00000001"
    broken.mkdir(parents=True)
    (broken / "part-0.parquet").write_text("made up for the test: not a Parquet file")
    with pytest.raises((PySparkException, Py4JJavaError)):
        merge_order_headers(spark, heads, str(tmp_path / "merged"))
