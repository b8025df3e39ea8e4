"""One clean, joined table of sales that reports read in place of the order tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sqlmarker.functions.money import line_net
from sqlmarker.operators.quality import quarantine_order_lines


def plain_country(country: Column) -> Column:
    """Lower-cased and without white space at either end; null if nothing remains."""
    return F.nullif(F.lower(F.btrim(country, F.lit(" \t\r\n"))), F.lit(""))


def sales_mart(tables: dict[str, DataFrame]) -> DataFrame:
    """Every clean order line with its order, customer, employee, shipper, product and supplier.

    Lines that break a rule of ``quarantine_order_lines`` are left out.  A reference that is
    null or matches nothing gives nulls and never drops the line; repeated rows count once.
    Orders and products are completed before they meet the lines, so the largest table is
    joined twice only.
    """
    customers = tables["customers"].select("customer_id", "company_name", plain_country(F.col("country")).alias("customer_country"))
    employees = tables["employees"].select("employee_id", "last_name")
    shippers = tables["shippers"].select(F.col("shipper_id").alias("ship_via"), F.col("company_name").alias("shipper"))
    suppliers = tables["suppliers"].select("supplier_id", plain_country(F.col("country")).alias("supplier_country"))
    orders = (
        tables["order_headers"].select("order_id", "order_date", "customer_id", "employee_id", "ship_via")
        .join(customers.dropDuplicates(["customer_id"]), "customer_id", "left")
        .join(employees.dropDuplicates(["employee_id"]), "employee_id", "left")
        .join(shippers.dropDuplicates(["ship_via"]), "ship_via", "left")
        .dropDuplicates(["order_id"])
    )
    products = (
        tables["products"].select("product_id", "category", "supplier_id")
        .join(suppliers.dropDuplicates(["supplier_id"]), "supplier_id", "left")
        .dropDuplicates(["product_id"])
    )
    lines = quarantine_order_lines(tables["order_details"], tables["order_headers"], tables["products"])
    return (
        lines.where(F.col("reason").isNull())
        .join(orders, "order_id", "left")
        .join(products, "product_id", "left")
        .select(
            "order_id", "product_id", "order_date", "customer_id", "company_name", "customer_country", "employee_id",
            "last_name", "shipper", "category", "supplier_country", "quantity",
            line_net(F.col("unit_price"), F.col("discount"), F.col("quantity")).cast("double").alias("net"),
        )
    )


def write_sales_mart(spark: SparkSession, mart: DataFrame, name: str, path: str, buckets: int | None = None) -> DataFrame:
    """Store the sales as table ``name``, bucketed by order.

    Reports that group by order_id, or join with another table in as many buckets of it,
    read the table without a shuffle.  ``buckets`` should give files of some hundred
    megabytes; by default there are as many as the session has shuffle partitions.  With
    ``quality.line_partitions`` of the lines, the sales are stored as they were dealt out before.
    """
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    by_order = mart.repartition(buckets, "order_id").write.bucketBy(buckets, "order_id").sortBy("order_id")
    by_order.format("parquet").option("path", path).saveAsTable(name)
    return spark.table(name)


# Standard SQL stating what sales_mart returns (tests compare on DuckDB).
SALES_MART_SQL = """
WITH lines AS (SELECT DISTINCT order_id, product_id, unit_price, quantity, discount FROM order_details),
     clean AS (SELECT * FROM lines WHERE quantity > 0
                 AND order_id IN (SELECT order_id FROM order_headers)
                 AND product_id IN (SELECT product_id FROM products)),
     pairs AS (SELECT order_id, product_id FROM lines GROUP BY ALL HAVING count(*) = 1)
SELECT l.order_id, l.product_id, o.order_date, o.customer_id, c.company_name,
       nullif(lower(trim(c.country, chr(32) || chr(9) || chr(10) || chr(13))), '') AS customer_country,
       o.employee_id, e.last_name, s.company_name AS shipper, p.category,
       nullif(lower(trim(u.country, chr(32) || chr(9) || chr(10) || chr(13))), '') AS supplier_country,
       l.quantity, CAST(l.unit_price * (1 - l.discount) * l.quantity AS DOUBLE) AS net
FROM clean l
JOIN pairs USING (order_id, product_id)
LEFT JOIN (SELECT DISTINCT order_id, order_date, customer_id, employee_id, ship_via FROM order_headers) o ON o.order_id = l.order_id
LEFT JOIN (SELECT DISTINCT customer_id, company_name, country FROM customers) c ON c.customer_id = o.customer_id
LEFT JOIN (SELECT DISTINCT employee_id, last_name FROM employees) e ON e.employee_id = o.employee_id
LEFT JOIN (SELECT DISTINCT shipper_id, company_name FROM shippers) s ON s.shipper_id = o.ship_via
LEFT JOIN (SELECT DISTINCT product_id, category, supplier_id FROM products) p ON p.product_id = l.product_id
LEFT JOIN (SELECT DISTINCT supplier_id, country FROM suppliers) u ON u.supplier_id = p.supplier_id
"""
