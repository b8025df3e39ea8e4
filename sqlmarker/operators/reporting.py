"""Sales and operations reports over the order database.

Revenue is always the exact decimal sum of unit_price * (1 - discount) * quantity,
turned into a double only for output.  Order lines, the largest table, are
reduced per order or per product before they meet any other table, so joins
carry aggregates instead of lines; Spark's partial aggregation combines rows on
the map side before each shuffle, which also blunts hot keys such as a product
that appears in a tenth of all lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sqlmarker.functions.money import line_net
from sqlmarker.functions.times import micros_between



def _net():
    return line_net(F.col("unit_price"), F.col("discount"), F.col("quantity"))


def unique_order_headers(order_headers: DataFrame, *columns: str) -> DataFrame:
    """One header per order_id.  Copies of an order_id are identical, so any copy serves."""
    cols = [c for c in columns if c != "order_id"]
    return order_headers.groupBy("order_id").agg(*[F.any_value(c).alias(c) for c in cols])


def order_net_totals(order_details: DataFrame) -> DataFrame:
    """Exact net total (decimal) and line count per order_id over all lines, repeats included."""
    return order_details.groupBy("order_id").agg(F.sum(_net()).alias("total"), F.count(F.lit(1)).alias("lines"))


def revenue_by_product(order_details: DataFrame, products: DataFrame) -> DataFrame:
    per_product = order_details.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("quantity").cast("bigint")).alias("units"),
        F.sum(_net()).cast("double").alias("revenue"),
    )
    names = products.select("product_id", "product_name")
    return per_product.join(names, "product_id", "left").select(
        "product_id", "product_name", "lines", "units", "revenue"
    )


def revenue_by_customer(order_details: DataFrame, order_headers: DataFrame) -> DataFrame:
    """Net revenue and order count per customer_id (NULL is one group).

    Lines are summed per order first; orders then join their unique header.
    """
    per_order = order_net_totals(order_details)
    heads = unique_order_headers(order_headers, "customer_id")
    return (
        per_order.join(heads, "order_id")
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("total").cast("double").alias("revenue"))
    )


def monthly_sales_by_employee(order_details: DataFrame, order_headers: DataFrame, employees: DataFrame) -> DataFrame:
    per_order = order_net_totals(order_details)
    heads = unique_order_headers(order_headers, "employee_id", "order_date").select(
        "order_id", "employee_id", F.trunc(F.col("order_date").cast("date"), "month").alias("month")
    )
    sales = (
        per_order.join(heads, "order_id")
        .groupBy("employee_id", "month")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("total").cast("double").alias("revenue"))
    )
    names = employees.select("employee_id", "last_name")
    return sales.join(names, "employee_id", "left").select(
        "employee_id", "last_name", "month", "orders", "revenue"
    )


def shipper_performance(order_headers: DataFrame, shippers: DataFrame) -> DataFrame:
    """Per ship_via: shipped orders, mean days to ship (fractional), share shipped late."""
    heads = unique_order_headers(
        order_headers, "ship_via", "order_date", "shipped_date", "required_date"
    ).where(F.col("ship_via").isNotNull() & F.col("shipped_date").isNotNull())
    micros = micros_between(F.col("order_date"), F.col("shipped_date"))
    stats = heads.groupBy("ship_via").agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg(micros / F.lit(86_400_000_000.0)).alias("avg_days"),
        (F.count_if(F.col("shipped_date") > F.col("required_date")) / F.count(F.lit(1))).alias("late_share"),
    )
    names = shippers.select(F.col("shipper_id").alias("ship_via"), "company_name").dropDuplicates(["ship_via"])
    return stats.join(names, "ship_via", "left").select("ship_via", "company_name", "orders", "avg_days", "late_share")


def products_to_reorder(products: DataFrame, suppliers: DataFrame) -> DataFrame:
    due = products.where(
        ~F.col("discontinued") & ((F.col("units_in_stock") + F.col("units_on_order")) <= F.col("reorder_level"))
    )
    names = suppliers.select("supplier_id", F.col("company_name").alias("supplier_name"))
    return due.join(names, "supplier_id", "left").select(
        "product_id", "product_name", "units_in_stock", "units_on_order", "reorder_level", "supplier_name"
    )


def top_orders_by_total(order_details: DataFrame, order_headers: DataFrame, n: int = 100) -> DataFrame:
    """The n orders with the largest net total, ties broken by the smaller order_id.

    Totals are computed per order, then ranked with a global sort that Spark
    turns into a per-partition top-n followed by a single merge of n rows per
    partition (TakeOrderedAndProject), so no partition ships more than n rows.
    """
    per_order = order_net_totals(order_details)
    heads = unique_order_headers(order_headers, "customer_id")
    top = (
        per_order.join(heads, "order_id")
        .select("order_id", "customer_id", "total")
        .orderBy(F.col("total").desc(), F.col("order_id").asc())
        .limit(n)
    )
    rank = F.row_number().over(Window.orderBy(F.col("total").desc(), F.col("order_id").asc()))
    return top.select(rank.cast("int").alias("rank"), "order_id", "customer_id", F.col("total").cast("double").alias("total"))


def approx_order_total_quantiles(
    order_details: DataFrame,
    order_headers: DataFrame,
    probabilities: tuple[float, ...] = (0.5, 0.9, 0.99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Per year of order date: approximate percentiles of order net totals.

    percentile_approx keeps a mergeable quantile sketch per group, so the
    aggregation is partial per partition and no group is gathered whole.
    accuracy 10,000 bounds the rank error by n/10,000.
    """
    per_order = order_net_totals(order_details).select("order_id", F.col("total").cast("double").alias("total"))
    heads = unique_order_headers(order_headers, "order_date").select("order_id", F.year("order_date").alias("year"))
    probs = F.array(*[F.lit(float(p)) for p in probabilities])
    stats = (
        per_order.join(heads, "order_id")
        .groupBy("year")
        .agg(F.percentile_approx("total", probs, accuracy).alias("values"), F.count(F.lit(1)).alias("orders"))
    )
    return stats.select(
        F.col("year").cast("int").alias("year"),
        F.posexplode(F.arrays_zip(probs.alias("p"), F.col("values").alias("value"))).alias("i", "pv"),
        "orders",
    ).select("year", F.col("pv.p").alias("p"), F.col("pv.value").alias("value"), "orders")


def approx_top_products(order_details: DataFrame, min_share: float = 0.02) -> DataFrame:
    """Products appearing in at least about `min_share` of all order lines.

    Line counts per product come from one partial-aggregated group-by (each
    partition is reduced to one row per product before the shuffle, so a
    product in a tenth of all lines costs no more than any other).  The total
    line count is a single scalar.  Products at or above three quarters of the
    threshold are kept: every product at `min_share` appears and none below
    half of it does, while the counts themselves are exact.
    """
    total = order_details.count()
    per_product = order_details.groupBy("product_id").agg(F.count(F.lit(1)).alias("lines"))
    return per_product.where(F.col("lines") >= F.lit(total * min_share * 0.75)).select("product_id", "lines")


# Standard SQL stating what the reports above return (tests compare on DuckDB).
_NET_SQL = "d.unit_price * (1 - d.discount) * d.quantity"
REVENUE_BY_PRODUCT_SQL = f"""
SELECT d.product_id, any_value(p.product_name) AS product_name, count(*) AS lines,
       sum(d.quantity) AS units, CAST(sum({_NET_SQL}) AS DOUBLE) AS revenue
FROM order_details d LEFT JOIN products p ON p.product_id = d.product_id
GROUP BY d.product_id
"""
REVENUE_BY_CUSTOMER_SQL = f"""
WITH o AS (SELECT DISTINCT order_id, customer_id FROM order_headers)
SELECT o.customer_id, count(DISTINCT o.order_id) AS orders, CAST(sum({_NET_SQL}) AS DOUBLE) AS revenue
FROM order_details d JOIN o ON o.order_id = d.order_id GROUP BY o.customer_id
"""
MONTHLY_SALES_BY_EMPLOYEE_SQL = f"""
WITH o AS (SELECT DISTINCT order_id, employee_id, order_date FROM order_headers)
SELECT o.employee_id, any_value(e.last_name) AS last_name, CAST(date_trunc('month', o.order_date) AS DATE) AS month,
       count(DISTINCT o.order_id) AS orders, CAST(sum({_NET_SQL}) AS DOUBLE) AS revenue
FROM order_details d JOIN o ON o.order_id = d.order_id LEFT JOIN employees e ON e.employee_id = o.employee_id
GROUP BY o.employee_id, CAST(date_trunc('month', o.order_date) AS DATE)
"""
SHIPPER_PERFORMANCE_SQL = """
WITH o AS (SELECT DISTINCT order_id, ship_via, order_date, shipped_date, required_date FROM order_headers
           WHERE ship_via IS NOT NULL AND shipped_date IS NOT NULL)
SELECT o.ship_via, any_value(s.company_name) AS company_name, count(*) AS orders,
       avg((epoch_us(o.shipped_date) - epoch_us(o.order_date)) / 86400000000.0) AS avg_days,
       CAST(count(*) FILTER (WHERE o.shipped_date > o.required_date) AS DOUBLE) / count(*) AS late_share
FROM o LEFT JOIN shippers s ON s.shipper_id = o.ship_via GROUP BY o.ship_via
"""
PRODUCTS_TO_REORDER_SQL = """
SELECT p.product_id, p.product_name, p.units_in_stock, p.units_on_order, p.reorder_level,
       s.company_name AS supplier_name
FROM products p LEFT JOIN suppliers s ON s.supplier_id = p.supplier_id
WHERE NOT p.discontinued AND p.units_in_stock + p.units_on_order <= p.reorder_level
"""
TOP_ORDERS_BY_TOTAL_SQL = f"""
WITH t AS (SELECT d.order_id, sum({_NET_SQL}) AS total FROM order_details d GROUP BY d.order_id),
     o AS (SELECT DISTINCT order_id, customer_id FROM order_headers)
SELECT CAST(row_number() OVER (ORDER BY t.total DESC, t.order_id) AS INTEGER) AS rank, t.order_id, o.customer_id,
       CAST(t.total AS DOUBLE) AS total
FROM t JOIN o ON o.order_id = t.order_id ORDER BY t.total DESC, t.order_id LIMIT 100
"""
