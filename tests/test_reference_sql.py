"""Jobs equal their reference SQL run on DuckDB, on the sample tables and on the odd tables.

The odd tables hold NULLs, repeated rows and repeated keys.
"""

import datetime
import decimal
import math
import os

import duckdb
import pytest

from sqlmarker import jobs
from sqlmarker.operators import hierarchy, quality, relational, reporting, sales_mart
from sqlmarker.plans import submissions

CASES = {
    "all_customers": relational.ALL_CUSTOMERS_SQL,
    "supplier_contact_titles": relational.SUPPLIER_CONTACT_TITLES_SQL,
    "customers_in_city": relational.CUSTOMERS_IN_CITY_SQL,
    "customers_in_second_city": relational.CUSTOMERS_IN_SECOND_CITY_SQL,
    "orders_by_freight": relational.ORDERS_BY_FREIGHT_SQL,
    "sales_contacts_by_company": relational.SALES_CONTACTS_BY_COMPANY_SQL,
    "customers_with_fax": relational.CUSTOMERS_WITH_FAX_SQL,
    "customers_in_country_with_fax": relational.CUSTOMERS_IN_COUNTRY_WITH_FAX_SQL,
    "customers_in_countries_outside_cities": relational.CUSTOMERS_IN_COUNTRIES_OUTSIDE_CITIES_SQL,
    "orders_to_countries_with_employee": relational.ORDERS_TO_COUNTRIES_WITH_EMPLOYEE_SQL,
    "contacts_per_country": relational.CONTACTS_PER_COUNTRY_SQL,
    "stocked_products_in_price_band": relational.STOCKED_PRODUCTS_IN_PRICE_BAND_SQL,
    "managers_per_title": relational.MANAGERS_PER_TITLE_SQL,
    "non_sales_managers_per_title": relational.NON_SALES_MANAGERS_PER_TITLE_SQL,
    "order_discount_product": relational.ORDER_DISCOUNT_PRODUCT_SQL,
    "order_totals_with_rep": relational.ORDER_TOTALS_WITH_REP_SQL,
    "orders_of_known_customers": relational.ORDERS_OF_KNOWN_CUSTOMERS_SQL,
    "order_lines_with_orders": relational.ORDER_LINES_WITH_ORDERS_SQL,
    "line_amounts": relational.LINE_AMOUNTS_SQL,
    "distinct_order_lines": quality.DISTINCT_ORDER_LINES_SQL,
    "dedupe_customers": quality.DEDUPE_CUSTOMERS_SQL,
    "validate_order_tables": quality.VALIDATE_ORDER_TABLES_SQL,
    "quarantine_order_lines": quality.QUARANTINE_ORDER_LINES_SQL,
    "upsert_order_headers": quality.UPSERT_ORDER_HEADERS_SQL,
    "sales_mart": sales_mart.SALES_MART_SQL,
    "revenue_by_product": reporting.REVENUE_BY_PRODUCT_SQL,
    "revenue_by_customer": reporting.REVENUE_BY_CUSTOMER_SQL,
    "monthly_sales_by_employee": reporting.MONTHLY_SALES_BY_EMPLOYEE_SQL,
    "shipper_performance": reporting.SHIPPER_PERFORMANCE_SQL,
    "products_to_reorder": reporting.PRODUCTS_TO_REORDER_SQL,
    "top_orders_by_total": reporting.TOP_ORDERS_BY_TOTAL_SQL,
    "employee_reporting_depth": hierarchy.EMPLOYEE_REPORTING_DEPTH_SQL,
    "employee_team_sizes": hierarchy.EMPLOYEE_TEAM_SIZES_SQL,
    "student_from_filename": submissions.STUDENT_FROM_FILENAME_SQL,
    "select_answer_set": submissions.SELECT_ANSWER_SET_SQL,
    "late_submissions": submissions.LATE_SUBMISSIONS_SQL,
    "latest_submissions": submissions.LATEST_SUBMISSIONS_SQL,
    "identical_submissions": submissions.IDENTICAL_SUBMISSIONS_SQL,
}
TABLES = (
    "customers suppliers employees shippers products order_headers order_details assignments questions submissions"
).split()


def canon(v):
    if v is None:
        return ("null",)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, float):
        return ("nan",) if math.isnan(v) else ("n", float(f"{v:.9g}"))
    if isinstance(v, decimal.Decimal):
        return ("n", float(f"{float(v):.9g}"))
    if isinstance(v, int):
        return ("n", v)
    if isinstance(v, datetime.datetime):
        return ("t", v.replace(tzinfo=None).isoformat())
    if isinstance(v, datetime.date):
        return ("d", v.isoformat())
    if isinstance(v, (list, tuple)):
        return ("l", tuple(canon(x) for x in v))
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("y", bytes(v))
    return ("s", str(v))


def duck(data_dir, sql):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_equals_reference_sql(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} tables")
    df = getattr(jobs, name)(spark, data_dir)
    cols, want = duck(data_dir, CASES[name])
    assert df.columns == cols
    assert sorted(tuple(canon(v) for v in r) for r in df.collect()) == sorted(tuple(canon(v) for v in r) for r in want)


def test_sorted_jobs_keep_their_order(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    freights = [r.freight for r in jobs.orders_by_freight(spark, data_dir).collect()]
    present = [f for f in freights if f is not None]
    assert present == sorted(present, reverse=True)
    assert freights[len(present):] == [None] * (len(freights) - len(present))
    names = [r.company_name.lower() for r in jobs.sales_contacts_by_company(spark, data_dir).collect()]
    assert names == sorted(names)
    ranks = [(r.rank, r.total) for r in jobs.top_orders_by_total(spark, data_dir).collect()]
    assert [r for r, _ in ranks] == list(range(1, len(ranks) + 1))
    assert [t for _, t in ranks] == sorted((t for _, t in ranks), reverse=True)
