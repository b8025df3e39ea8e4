"""Data-quality jobs for the order database: checks, quarantine, de-duplication, merge.

All checks are joins and aggregations that Spark runs in parallel.  No check
collects rows; the report holds one row per check.
"""

from __future__ import annotations

import warnings

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ORDER_HEADER_COLUMNS = (
    "order_id",
    "customer_id",
    "employee_id",
    "order_date",
    "shipped_date",
    "ship_via",
    "freight",
    "ship_country",
)

CHECKS = (
    "orders_unknown_customer",
    "orders_null_customer",
    "orders_unknown_shipper",
    "orders_shipped_before_ordered",
    "lines_unknown_order",
    "lines_unknown_product",
    "lines_bad_quantity",
    "repeated_rows",
)


# Order lines that one task compares with each other in memory.
LINES_PER_TASK = 500_000


def line_partitions(order_details: DataFrame) -> int:
    """In how many parts to deal out the order lines, so that a part stays small however many lines there are."""
    usual = int(order_details.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(usual, -(-order_details.count() // LINES_PER_TASK))


def distinct_order_lines(order_details: DataFrame) -> DataFrame:
    """Verbatim repeated lines collapse; lines differing in any column stay."""
    return order_details.select("order_id", "product_id", "unit_price", "quantity", "discount").distinct()


def dedupe_customers(customers: DataFrame) -> DataFrame:
    """One row per customer_id with the number of copies.

    Copies of a customer_id are identical, so any value of the group is the
    value; `any_value` keeps the aggregation partial on the map side.
    """
    return customers.groupBy("customer_id").agg(
        F.any_value("company_name").alias("company_name"),
        F.any_value("city").alias("city"),
        F.any_value("country").alias("country"),
        F.any_value("fax").alias("fax"),
        F.count(F.lit(1)).alias("copies"),
    )


def _stacked(counts: DataFrame, checks: tuple[str, ...]) -> DataFrame:
    """One report row per check from one row of counts with a column for each and ``total``."""
    pairs = ", ".join(f"'{check}', coalesce({check}, 0)" for check in checks)
    return counts.selectExpr(f"stack({len(checks)}, {pairs}) AS (check, bad)", "coalesce(total, 0) AS total")


def validate_order_tables(
    customers: DataFrame, shippers: DataFrame, products: DataFrame, order_headers: DataFrame, order_details: DataFrame
) -> DataFrame:
    """Count broken references and impossible values, one row per check.

    Each table is read whole once: equal rows are counted first, which finds the
    repeats, and the other checks add up these counts.  Rows are then summed per
    reference, so a customer or product with a large share of all rows meets the table
    that it refers to as one row.
    """
    def counted(df: DataFrame) -> DataFrame:
        return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))

    def known(df: DataFrame, key: str, name: str, flag: str) -> DataFrame:
        return df.select(F.col(key).alias(name)).distinct().withColumn(flag, F.lit(True))

    def rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("copies")).otherwise(0))

    repeats = F.sum(F.col("copies") - 1).alias("repeated_rows")
    rows = F.sum("copies").alias("total")
    headers = (
        counted(order_headers)
        .groupBy("customer_id", "ship_via")
        .agg(rows_where(F.col("shipped_date") < F.col("order_date")).alias("before"), repeats, rows)
        .withColumnRenamed("total", "copies")
        .join(known(customers, "customer_id", "customer_id", "has_customer"), "customer_id", "left")
        .join(known(shippers, "shipper_id", "ship_via", "has_shipper"), "ship_via", "left")
        .agg(
            rows_where(F.col("customer_id").isNotNull() & F.col("has_customer").isNull()).alias("orders_unknown_customer"),
            rows_where(F.col("customer_id").isNull()).alias("orders_null_customer"),
            rows_where(F.col("ship_via").isNotNull() & F.col("has_shipper").isNull()).alias("orders_unknown_shipper"),
            F.sum("before").alias("orders_shipped_before_ordered"),
            F.sum("repeated_rows").alias("repeated_rows"),
            rows,
        )
    )
    # One shuffle by order serves the count of equal rows and the join with the orders.
    lines = (
        counted(order_details.repartition(line_partitions(order_details), "order_id"))
        .join(known(order_headers, "order_id", "order_id", "has_order"), "order_id", "left")
        .groupBy("product_id")
        .agg(
            rows_where(F.col("has_order").isNull()).alias("lines_unknown_order"),
            rows_where(F.col("quantity") <= 0).alias("lines_bad_quantity"),
            repeats,
            rows,
        )
        .withColumnRenamed("total", "copies")
        .join(known(products, "product_id", "product_id", "has_product"), "product_id", "left")
        .agg(
            rows_where(F.col("has_product").isNull()).alias("lines_unknown_product"),
            *[F.sum(name).alias(name) for name in ("lines_unknown_order", "lines_bad_quantity", "repeated_rows")],
            rows,
        )
    )
    report = (
        _stacked(headers, (*CHECKS[:4], "repeated_rows"))
        .unionByName(_stacked(lines, CHECKS[4:]))
        .unionByName(_stacked(counted(customers).agg(repeats, rows), ("repeated_rows",)))
    )
    return report.groupBy("check").agg(F.sum("bad").alias("bad"), F.sum("total").alias("total"))


class CheckFailed(RuntimeError):
    """Raised when a check configured to fail finds bad rows."""


def enforce_checks(report: DataFrame, fail_on: tuple[str, ...] = (), warn=warnings.warn) -> list[tuple[str, int, int]]:
    """Act on a validation report: raise for checks in `fail_on`, warn for the others.

    The report has one row per check, so collecting it is bounded by the
    number of checks (eight), not by the data.
    """
    rows = [(r["check"], r["bad"], r["total"]) for r in report.collect()]
    failed = [r for r in rows if r[1] and r[0] in fail_on]
    for name, bad, total in rows:
        if bad and name not in fail_on:
            warn(f"check {name}: {bad} of {total} rows are bad")
    if failed:
        raise CheckFailed(", ".join(f"{n}: {b} of {t}" for n, b, t in failed))
    return rows


def quarantine_order_lines(order_details: DataFrame, order_headers: DataFrame, products: DataFrame) -> DataFrame:
    """Each distinct order line with the first rule it breaks, NULL when clean.

    Rules in order: unknown_order, unknown_product, bad_quantity, conflicting_line
    (another distinct line has the same order_id and product_id).  References are
    tested with left outer joins against distinct key sets; the conflict rule is a
    window count over (order_id, product_id).  Lines are shuffled by order_id once,
    which serves the distinct step, the window and the join with the orders.
    """
    from pyspark.sql.window import Window

    columns = ("order_id", "product_id", "unit_price", "quantity", "discount")
    lines = distinct_order_lines(order_details.select(*columns).repartition(line_partitions(order_details), "order_id"))
    order_ids = order_headers.select("order_id").distinct().withColumn("_has_order", F.lit(True))
    product_ids = products.select("product_id").distinct().withColumn("_has_product", F.lit(True))
    per_pair = Window.partitionBy("order_id", "product_id")
    tagged = (
        lines.withColumn("_pair_rows", F.count(F.lit(1)).over(per_pair))
        .join(order_ids, "order_id", "left")
        .join(product_ids, "product_id", "left")
    )
    reason = (
        F.when(F.col("_has_order").isNull(), F.lit("unknown_order"))
        .when(F.col("_has_product").isNull(), F.lit("unknown_product"))
        .when(F.col("quantity") <= 0, F.lit("bad_quantity"))
        .when(F.col("_pair_rows") > 1, F.lit("conflicting_line"))
    )
    return tagged.select("order_id", "product_id", "unit_price", "quantity", "discount", reason.alias("reason"))


def write_quarantine(lines_with_reason: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Write clean lines and quarantined lines (with reason) as two tables.

    The tagged lines are cached once so both writes share one computation.
    """
    tagged = lines_with_reason.persist()
    try:
        tagged.where(F.col("reason").isNull()).drop("reason").write.mode("overwrite").parquet(clean_path)
        tagged.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(quarantine_path)
    finally:
        tagged.unpersist()


def merge_order_headers(spark: SparkSession, updates: DataFrame, target_path: str) -> DataFrame:
    """Merge header rows into the keyed table at `target_path`, one row per order_id.

    Copies of an order_id are identical, so the merged row is any copy: the
    existing table and the batch are unioned and reduced per key.  The new
    version is written next to the old one and then becomes the current
    version through a small pointer table, so a stop at any moment leaves
    either the old or the new state, never a partial one, and merging the
    same rows again yields the same table.
    """
    batch = updates.select(*ORDER_HEADER_COLUMNS)
    current = _current_version(spark, target_path)
    if current is not None:
        existing = spark.read.parquet(current)
        merged_input = existing.unionByName(batch)
        version = _next_version(current)
    else:
        merged_input = batch
        version = 1
    merged = merged_input.groupBy("order_id").agg(
        *[F.any_value(c).alias(c) for c in ORDER_HEADER_COLUMNS if c != "order_id"]
    ).select(*ORDER_HEADER_COLUMNS)
    out = f"{target_path.rstrip('/')}/v{version:08d}"
    merged.write.mode("overwrite").parquet(out)
    spark.createDataFrame([(version, out)], "version long, path string").coalesce(1).write.mode(
        "overwrite"
    ).parquet(f"{target_path.rstrip('/')}/ptr_{version:08d}")
    return spark.read.parquet(out)


def _pointers(spark: SparkSession, target_path: str) -> list[tuple[int, str]]:
    try:
        df = spark.read.parquet(f"{target_path.rstrip('/')}/ptr_*")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []  # nothing was merged yet
    return sorted((r["version"], r["path"]) for r in df.collect())


def _current_version(spark: SparkSession, target_path: str) -> str | None:
    pointers = _pointers(spark, target_path)
    return pointers[-1][1] if pointers else None


def _next_version(current: str) -> int:
    return int(current.rstrip("/").rsplit("/v", 1)[1]) + 1


# Standard SQL stating what the checks above return (tests compare on DuckDB).
DISTINCT_ORDER_LINES_SQL = (
    "SELECT DISTINCT order_id, product_id, unit_price, quantity, discount FROM order_details"
)
DEDUPE_CUSTOMERS_SQL = (
    "SELECT customer_id, any_value(company_name) AS company_name, any_value(city) AS city, "
    "any_value(country) AS country, any_value(fax) AS fax, count(*) AS copies FROM customers GROUP BY customer_id"
)
VALIDATE_ORDER_TABLES_SQL = """
WITH oh AS (SELECT count(*) AS n FROM order_headers),
     od AS (SELECT count(*) AS n FROM order_details),
     cu AS (SELECT count(*) AS n FROM customers),
     rep AS (
        SELECT (SELECT n FROM oh) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_headers))
             + (SELECT n FROM od) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_details))
             + (SELECT n FROM cu) - (SELECT count(*) FROM (SELECT DISTINCT * FROM customers)) AS n)
SELECT 'orders_unknown_customer' AS "check",
       (SELECT count(*) FROM order_headers o WHERE customer_id IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = o.customer_id)) AS bad,
       (SELECT n FROM oh) AS total
UNION ALL SELECT 'orders_null_customer', (SELECT count(*) FROM order_headers WHERE customer_id IS NULL), (SELECT n FROM oh)
UNION ALL SELECT 'orders_unknown_shipper',
       (SELECT count(*) FROM order_headers o WHERE ship_via IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM shippers s WHERE s.shipper_id = o.ship_via)), (SELECT n FROM oh)
UNION ALL SELECT 'orders_shipped_before_ordered',
       (SELECT count(*) FROM order_headers WHERE shipped_date < order_date), (SELECT n FROM oh)
UNION ALL SELECT 'lines_unknown_order',
       (SELECT count(*) FROM order_details d
          WHERE NOT EXISTS (SELECT 1 FROM order_headers o WHERE o.order_id = d.order_id)), (SELECT n FROM od)
UNION ALL SELECT 'lines_unknown_product',
       (SELECT count(*) FROM order_details d
          WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = d.product_id)), (SELECT n FROM od)
UNION ALL SELECT 'lines_bad_quantity', (SELECT count(*) FROM order_details WHERE quantity <= 0), (SELECT n FROM od)
UNION ALL SELECT 'repeated_rows', (SELECT n FROM rep), (SELECT n FROM oh) + (SELECT n FROM od) + (SELECT n FROM cu)
"""
QUARANTINE_ORDER_LINES_SQL = """
WITH lines AS (SELECT DISTINCT order_id, product_id, unit_price, quantity, discount FROM order_details),
     pairs AS (SELECT order_id, product_id, count(*) AS n FROM lines GROUP BY order_id, product_id)
SELECT l.order_id, l.product_id, l.unit_price, l.quantity, l.discount,
       CASE WHEN NOT EXISTS (SELECT 1 FROM order_headers o WHERE o.order_id = l.order_id) THEN 'unknown_order'
            WHEN NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = l.product_id) THEN 'unknown_product'
            WHEN l.quantity <= 0 THEN 'bad_quantity'
            WHEN p.n > 1 THEN 'conflicting_line' END AS reason
FROM lines l JOIN pairs p ON p.order_id = l.order_id AND p.product_id = l.product_id
"""
UPSERT_ORDER_HEADERS_SQL = (
    "SELECT DISTINCT order_id, customer_id, employee_id, order_date, shipped_date, ship_via, freight, ship_country "
    "FROM order_headers"
)
