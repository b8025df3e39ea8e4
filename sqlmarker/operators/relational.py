"""The model queries of the homework assignments, written with the DataFrame API.

Each function takes the order tables as DataFrames and returns the result the
question asks for.  Text predicates ignore letter case (see functions.text);
rows repeated in a table stay repeated, as SQL's multiset semantics demand.
Filters are plain column predicates, so they are pushed to the Parquet scan
where the comparison allows it, and only the projected columns are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sqlmarker.functions.money import discount_product_sum, line_net
from sqlmarker.functions.text import (
    contains_ignore_case,
    equals_ignore_case,
    in_ignore_case,
    not_in_ignore_case,
)

# Places named by the first two assignments' questions.
FIRST_CITY = "Velmora"
SECOND_CITY = "Kalotor"
FAX_COUNTRY = "Belmora"
SIX_COUNTRIES = ("Avaria", "Costavia", "Dunmark", "Estrel", "Galdora", "Lunessa")
THREE_CITIES = ("Velmora", "Kalotor", "Marzen")
SHIP_COUNTRIES = ("Norrhavn", "Jorvik")


def all_customers(customers: DataFrame) -> DataFrame:
    """Every customer row and column as stored."""
    return customers


def supplier_contact_titles(suppliers: DataFrame) -> DataFrame:
    """Distinct supplier contact titles, compared exactly; NULL is one value."""
    return suppliers.select("contact_title").distinct()


def customers_in_city(customers: DataFrame, city: str = FIRST_CITY) -> DataFrame:
    """Company, contact and city of the customers in one city (case ignored)."""
    return customers.where(equals_ignore_case(F.col("city"), city)).select(
        "company_name", "contact_name", "city"
    )


def orders_by_freight(order_headers: DataFrame) -> DataFrame:
    """All order rows, highest freight first (NULL freight last, as in descending SQL order)."""
    return order_headers.select(
        "order_id", "order_date", "shipped_date", "customer_id", "freight"
    ).orderBy(F.col("freight").desc_nulls_last())


def sales_contacts_by_company(customers: DataFrame) -> DataFrame:
    """Customers whose title mentions sales, by company name ignoring case."""
    return (
        customers.where(contains_ignore_case(F.col("contact_title"), "sales"))
        .select("city", "company_name", "contact_name", "contact_title")
        .orderBy(F.lower(F.col("company_name")).asc_nulls_first())
    )


def customers_with_fax(customers: DataFrame) -> DataFrame:
    """Customers with any fax value, the empty string included."""
    return customers.where(F.col("fax").isNotNull()).select(
        "company_name", "contact_name", "city", "country", "fax"
    )


def customers_in_country_with_fax(customers: DataFrame, country: str = FAX_COUNTRY) -> DataFrame:
    return customers.where(
        equals_ignore_case(F.col("country"), country) & F.col("fax").isNotNull()
    ).select("company_name", "contact_name", "city", "country", "fax")


def customers_in_countries_outside_cities(
    customers: DataFrame,
    countries: tuple[str, ...] = SIX_COUNTRIES,
    cities: tuple[str, ...] = THREE_CITIES,
) -> DataFrame:
    """Customers in the named countries but none of the named cities; NULL city drops out."""
    return customers.where(
        in_ignore_case(F.col("country"), countries) & not_in_ignore_case(F.col("city"), cities)
    ).select("company_name", "contact_name", "city", "country", "region")


def orders_to_countries_with_employee(
    employees: DataFrame,
    order_headers: DataFrame,
    shippers: DataFrame,
    countries: tuple[str, ...] = SHIP_COUNTRIES,
) -> DataFrame:
    """Orders shipped to the named countries with the employee's last name.

    The shipper only has to exist, so it is a semi join: a shipper table with
    repeated ids must not repeat orders.  Shippers and employees are small
    dimension tables; Spark broadcasts them when their measured size is under
    the broadcast threshold and otherwise falls back to a shuffled join.
    """
    orders = order_headers.where(in_ignore_case(F.col("ship_country"), countries)).select(
        "order_id", "employee_id", "ship_via", "ship_name", "ship_country", "freight"
    )
    orders = orders.join(
        shippers.select(F.col("shipper_id").alias("ship_via")), "ship_via", "left_semi"
    )
    emp = employees.select("employee_id", "last_name")
    return orders.join(emp, "employee_id").select(
        "last_name", "order_id", "ship_name", "ship_country", "freight"
    )


def contacts_per_country(customers: DataFrame) -> DataFrame:
    """Non-NULL contact names per exact country value."""
    return customers.groupBy("country").agg(F.count("contact_name").alias("contacts"))


def stocked_products_in_price_band(products: DataFrame, low: float = 20, high: float = 50) -> DataFrame:
    """Products with low < unit_price < high (bounds excluded) that are in stock."""
    return products.where(
        (F.col("unit_price") > F.lit(low))
        & (F.col("unit_price") < F.lit(high))
        & (F.col("units_in_stock") > 0)
    )


def managers_per_title(customers: DataFrame) -> DataFrame:
    """Customer count per exact contact title among titles mentioning manager."""
    return (
        customers.where(contains_ignore_case(F.col("contact_title"), "manager"))
        .groupBy("contact_title")
        .agg(F.count("customer_id").alias("customers"))
        .select("customers", "contact_title")
    )


def non_sales_managers_per_title(customers: DataFrame) -> DataFrame:
    """Customers whose id is among non-sales managers, counted per exact title.

    The uncorrelated IN subquery becomes a left semi join on customer_id, so a
    customer listed twice in the subquery does not double its rows.
    """
    chosen = customers.where(
        contains_ignore_case(F.col("contact_title"), "manager")
        & ~contains_ignore_case(F.col("contact_title"), "sales")
    ).select("customer_id")
    return (
        customers.join(chosen, "customer_id", "left_semi")
        .groupBy("contact_title")
        .agg(F.count("customer_id").alias("customers"))
        .select("customers", "contact_title")
    )


def order_discount_product(order_details: DataFrame, order_headers: DataFrame) -> DataFrame:
    """Per (order, customer): sum of price * (price * discount) * quantity, by customer.

    Both sides keep their repeated rows, so a repeated header multiplies its lines.
    The aggregate is partial on the map side before the shuffle on order_id.
    """
    lines = order_details.select("order_id", "unit_price", "discount", "quantity")
    heads = order_headers.select("order_id", "customer_id")
    return (
        lines.join(heads, "order_id")
        .groupBy("order_id", "customer_id")
        .agg(discount_product_sum(F.col("unit_price"), F.col("discount"), F.col("quantity")).alias("amount"))
        .select("amount", "order_id", "customer_id")
        .orderBy(F.col("customer_id").asc_nulls_first(), "order_id")
    )


def order_totals_with_rep(
    order_details: DataFrame, order_headers: DataFrame, customers: DataFrame, employees: DataFrame
) -> DataFrame:
    """Per order: its customer, company, sales rep and net total, by company name.

    Order lines are first summed per order_id (the largest table is reduced
    before any join), then joined to the order's header and dimensions.
    Repeated header or customer rows multiply the total as SQL joins do.
    """
    per_order = order_details.groupBy("order_id").agg(
        F.sum(line_net(F.col("unit_price"), F.col("discount"), F.col("quantity"))).alias("total")
    )
    heads = order_headers.select("order_id", "customer_id", "employee_id")
    cust = customers.select("customer_id", "company_name")
    emp = employees.select("employee_id", "first_name", "last_name")
    joined = per_order.join(heads, "order_id").join(cust, "customer_id").join(emp, "employee_id")
    return (
        joined.groupBy("order_id", "customer_id", "company_name", "first_name", "last_name")
        .agg(F.sum("total").cast("double").alias("Order Total"))
        .select(
            F.col("order_id").alias("Order Number"),
            F.col("customer_id").alias("Customer"),
            F.col("company_name").alias("Company"),
            F.col("first_name").alias("Rep First"),
            F.col("last_name").alias("Rep Last"),
            "Order Total",
        )
        .orderBy(F.col("Company").asc_nulls_first())
    )


def orders_of_known_customers(order_headers: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders whose customer_id exists in customers (exact match); each order row once."""
    return order_headers.join(customers.select("customer_id"), "customer_id", "left_semi").select(
        "order_id", "customer_id", "employee_id", "order_date", "freight"
    )


def order_lines_with_orders(order_details: DataFrame, order_headers: DataFrame) -> DataFrame:
    """Inner equi-join of lines and headers on order_id, repeats multiplying."""
    return (
        order_details.select("order_id", "product_id", "quantity")
        .join(order_headers.select("order_id", "customer_id", "employee_id", "order_date"), "order_id")
        .select("order_id", "product_id", "quantity", "customer_id", "employee_id", "order_date")
    )


def line_amounts(order_details: DataFrame) -> DataFrame:
    """Net amount of every order line as a double, computed exactly first."""
    return order_details.select(
        "order_id",
        "product_id",
        line_net(F.col("unit_price"), F.col("discount"), F.col("quantity")).cast("double").alias("net"),
    )


# Standard SQL stating what each query above returns, over tables of the same
# names; the tests run it on DuckDB and compare.  Text comparisons spell out the
# case-insensitive matching with lower() and ILIKE.
ALL_CUSTOMERS_SQL = "SELECT * FROM customers"
SUPPLIER_CONTACT_TITLES_SQL = "SELECT DISTINCT contact_title FROM suppliers"
CUSTOMERS_IN_CITY_SQL = (
    "SELECT company_name, contact_name, city FROM customers WHERE lower(city) = 'velmora'"
)
CUSTOMERS_IN_SECOND_CITY_SQL = (
    "SELECT company_name, contact_name, city FROM customers WHERE lower(city) = 'kalotor'"
)
ORDERS_BY_FREIGHT_SQL = (
    "SELECT order_id, order_date, shipped_date, customer_id, freight FROM order_headers "
    "ORDER BY freight DESC NULLS LAST"
)
SALES_CONTACTS_BY_COMPANY_SQL = (
    "SELECT city, company_name, contact_name, contact_title FROM customers "
    "WHERE contact_title ILIKE '%sales%' ORDER BY lower(company_name) NULLS FIRST"
)
CUSTOMERS_WITH_FAX_SQL = (
    "SELECT company_name, contact_name, city, country, fax FROM customers WHERE fax IS NOT NULL"
)
CUSTOMERS_IN_COUNTRY_WITH_FAX_SQL = (
    "SELECT company_name, contact_name, city, country, fax FROM customers "
    "WHERE lower(country) = 'belmora' AND fax IS NOT NULL"
)
CUSTOMERS_IN_COUNTRIES_OUTSIDE_CITIES_SQL = (
    "SELECT company_name, contact_name, city, country, region FROM customers "
    "WHERE lower(country) IN ('avaria', 'costavia', 'dunmark', 'estrel', 'galdora', 'lunessa') "
    "AND lower(city) NOT IN ('velmora', 'kalotor', 'marzen')"
)
ORDERS_TO_COUNTRIES_WITH_EMPLOYEE_SQL = (
    "SELECT e.last_name, o.order_id, o.ship_name, o.ship_country, o.freight "
    "FROM order_headers o JOIN employees e ON e.employee_id = o.employee_id "
    "WHERE lower(o.ship_country) IN ('norrhavn', 'jorvik') "
    "AND o.ship_via IN (SELECT shipper_id FROM shippers)"
)
CONTACTS_PER_COUNTRY_SQL = "SELECT country, count(contact_name) AS contacts FROM customers GROUP BY country"
STOCKED_PRODUCTS_IN_PRICE_BAND_SQL = (
    "SELECT * FROM products WHERE unit_price > 20 AND unit_price < 50 AND units_in_stock > 0"
)
MANAGERS_PER_TITLE_SQL = (
    "SELECT count(customer_id) AS customers, contact_title FROM customers "
    "WHERE contact_title ILIKE '%manager%' GROUP BY contact_title"
)
NON_SALES_MANAGERS_PER_TITLE_SQL = (
    "SELECT count(customer_id) AS customers, contact_title FROM customers WHERE customer_id IN "
    "(SELECT customer_id FROM customers WHERE contact_title ILIKE '%manager%' "
    "AND contact_title NOT ILIKE '%sales%') GROUP BY contact_title"
)
ORDER_DISCOUNT_PRODUCT_SQL = (
    "SELECT CAST(sum(CAST(d.unit_price AS DECIMAL(12,4)) * (CAST(d.unit_price AS DECIMAL(12,4)) * d.discount) "
    "* CAST(d.quantity AS DECIMAL(7,0))) AS DOUBLE) AS amount, d.order_id, o.customer_id "
    "FROM order_details d JOIN order_headers o ON d.order_id = o.order_id "
    "GROUP BY d.order_id, o.customer_id ORDER BY o.customer_id NULLS FIRST, d.order_id"
)
ORDER_TOTALS_WITH_REP_SQL = (
    'SELECT d.order_id AS "Order Number", o.customer_id AS "Customer", c.company_name AS "Company", '
    'e.first_name AS "Rep First", e.last_name AS "Rep Last", '
    'CAST(sum(d.unit_price * (1 - d.discount) * d.quantity) AS DOUBLE) AS "Order Total" '
    "FROM order_details d JOIN order_headers o ON d.order_id = o.order_id "
    "JOIN customers c ON c.customer_id = o.customer_id JOIN employees e ON e.employee_id = o.employee_id "
    "GROUP BY d.order_id, o.customer_id, c.company_name, e.first_name, e.last_name "
    "ORDER BY c.company_name NULLS FIRST"
)
ORDERS_OF_KNOWN_CUSTOMERS_SQL = (
    "SELECT order_id, customer_id, employee_id, order_date, freight FROM order_headers "
    "WHERE customer_id IN (SELECT customer_id FROM customers)"
)
ORDER_LINES_WITH_ORDERS_SQL = (
    "SELECT d.order_id, d.product_id, d.quantity, o.customer_id, o.employee_id, o.order_date "
    "FROM order_details d JOIN order_headers o ON d.order_id = o.order_id"
)
LINE_AMOUNTS_SQL = (
    "SELECT order_id, product_id, CAST(unit_price * (1 - discount) * quantity AS DOUBLE) AS net FROM order_details"
)
