"""Loading a query's result from an external database over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def source_jdbc_query(
    spark: SparkSession,
    url: str,
    query: str | None = None,
    table: str | None = None,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Read `query` (pushed down whole) or `table` from a database.

    A `table` read can be split into `num_partitions` parallel range reads on
    a numeric `partition_column`, which is how large tables should be loaded;
    a `query` read is a single task, fit for small result sets.
    """
    reader = spark.read.format("jdbc").option("url", url)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if query is not None:
        if partition_column:
            raise ValueError("partitioned reads need a table, not a query")
        return reader.option("query", query).load()
    if table is None:
        raise ValueError("give a query or a table")
    reader = reader.option("dbtable", table)
    if partition_column:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", lower_bound)
            .option("upperBound", upper_bound)
            .option("numPartitions", num_partitions or spark.sparkContext.defaultParallelism)
        )
    return reader.load()
