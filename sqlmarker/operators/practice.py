"""A small copy of the order database for students to practise on.

A share of the customers is drawn, and everything that they refer to comes along, so
that joins on the copy behave as on the whole database.
"""

from __future__ import annotations

from decimal import ROUND_CEILING, Decimal
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Hexadecimal digits by which a draw is narrowed at a time: at most 4,096 counts reach the driver.
DIGITS = 3


def draw_exactly(ids: DataFrame, share: float, seed: int) -> DataFrame:
    """``share`` of the distinct values of a one-column table, rounded up, each equally likely.

    Every value gets a hash of itself and the seed, and those with the smallest hashes are
    taken, so neither the order nor the partitions of the rows matter.  The border between
    taken and left is found by counting hashes that begin alike, in place of a sort.  Nulls
    are not drawn; an empty table gives an empty one.
    """
    if not 0 <= share <= 1:
        raise ValueError(f"share must be between 0 and 1, not {share}")
    name = ids.columns[0]
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(name).cast("string")).cast("binary"), 256)
    hashed = ids.where(F.col(name).isNotNull()).distinct().withColumn("draw", digest).checkpoint()
    left = int((Decimal(str(share)) * hashed.count()).to_integral_value(ROUND_CEILING))
    border = ""
    while left:
        begins = F.substring("draw", 1, len(border) + DIGITS).alias("begins")
        counts = hashed.where(F.col("draw").startswith(border)).groupBy(begins).count().collect()
        for begin, count in sorted(map(tuple, counts)):
            if count > left:
                border = begin
                break
            left -= count
        else:  # all are taken
            return hashed.select(name)
    return hashed.where(F.col("draw") < border).select(name)


def with_managers(employees: DataFrame, named: DataFrame) -> DataFrame:
    """The ids of ``named`` that are employees, and those of their managers all the way up.

    Each step follows one link from the ids found last, so a loop of managers ends when it
    comes back to a known id.
    """
    links = employees.select("employee_id", "reports_to").distinct().checkpoint()
    known = newest = links.join(named, "employee_id", "left_semi").select("employee_id").distinct().checkpoint()
    while not newest.isEmpty():
        above = links.join(newest, "employee_id", "left_semi").select(F.col("reports_to").alias("employee_id")).distinct()
        newest = above.join(links, "employee_id", "left_semi").join(known, "employee_id", "left_anti").checkpoint()
        known = known.unionByName(newest).checkpoint()
    return known


def write_practice_database(
    spark: SparkSession, tables: dict[str, DataFrame], folder: str, share: float = 0.1, seed: int = 0
) -> dict[str, DataFrame]:
    """Write the seven order tables, cut to a share of the customers, below ``folder``.

    Kept are the drawn customers, their orders with all lines, and the employees (with
    their managers), shippers, products and suppliers that these name.  Repeated rows stay
    repeated and references that are null or match nothing stay as they are.  Each table
    is written once, and the next one reads the ids that it needs from there.
    """
    kept: dict[str, DataFrame] = {}

    def keep(name: str, key: str, wanted: DataFrame, column: str) -> None:
        ids = wanted.select(F.col(column).alias(key)).distinct()
        path = f"{folder}/{name}.parquet"
        tables[name].join(ids, key, "left_semi").select(*tables[name].columns).write.parquet(path)
        kept[name] = spark.read.schema(tables[name].schema).parquet(path)

    keep("customers", "customer_id", draw_exactly(tables["customers"].select("customer_id"), share, seed), "customer_id")
    keep("order_headers", "customer_id", kept["customers"], "customer_id")
    keep("order_details", "order_id", kept["order_headers"], "order_id")
    named = kept["order_headers"].select("employee_id").distinct()
    keep("employees", "employee_id", with_managers(tables["employees"], named), "employee_id")
    keep("shippers", "shipper_id", kept["order_headers"], "ship_via")
    keep("products", "product_id", kept["order_details"], "product_id")
    keep("suppliers", "supplier_id", kept["products"], "supplier_id")
    return kept


def rows_by_id(tables: dict[str, DataFrame]) -> DataFrame:
    """How many rows each table has for each value of its first column."""
    counts = [
        table.groupBy(F.col(table.columns[0]).cast("string").alias("id")).agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(name).alias("table_name"), "id", "rows")
        for name, table in tables.items()
    ]
    return reduce(DataFrame.unionByName, counts)
