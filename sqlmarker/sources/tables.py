"""Reading the order database and the homework tables.

Each table is one Parquet dataset below a data folder.  Reads are lazy, so the
column pruning and filter pushdown of each job reach the Parquet scan.
"""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The tables a model query or a submitted answer may name.
ORDER_TABLES = (
    "customers",
    "suppliers",
    "employees",
    "shippers",
    "products",
    "order_headers",
    "order_details",
)

# The homework side: assignments, model queries and uploaded files.
HOMEWORK_TABLES = ("assignments", "questions", "submissions")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of the data folder as a DataFrame."""
    return spark.read.parquet(table_path(data_dir, name))


def order_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in ORDER_TABLES}


def register_order_views(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Register the order tables as temporary views so SQL text can name them."""
    tables = order_tables(spark, data_dir)
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return tables


def tables_fingerprint(spark: SparkSession, data_dir: str, names: tuple[str, ...]) -> str:
    """A short name for the present files of some tables: it changes when any file is added, removed or rewritten.

    Only paths, sizes and times are read, not the files.
    """
    files = [
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(table_path(data_dir, name)).select("path", "length", "modificationTime")
        for name in names
    ]
    hashed = reduce(DataFrame.unionByName, files).select(F.xxhash64("*").cast("decimal(38,0)").alias("file"))
    count, total = hashed.agg(F.count("file"), F.sum("file")).first()
    return hashlib.sha256(f"{data_dir} {names} {count} {total}".encode()).hexdigest()[:24]
