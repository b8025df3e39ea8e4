"""The practice copy of the order database, compared with a plain walk over the rows, and the stored table of sales."""

import math
from collections import Counter

import pytest

import tiny_school
from sqlmarker.operators import practice, sales_mart
from sqlmarker.sources.tables import ORDER_TABLES, order_tables


def rows(table):
    return [row.asDict() for row in table.collect()]


def expected_copy(tables, customers):
    """What belongs to the copy for given customers, found row by row."""
    def keep(name, key, ids):
        return [row for row in tables[name] if row[key] in ids]

    found = {"customers": keep("customers", "customer_id", customers)}
    found["order_headers"] = keep("order_headers", "customer_id", customers)
    found["order_details"] = keep("order_details", "order_id", {o["order_id"] for o in found["order_headers"]})
    manager = {e["employee_id"]: e["reports_to"] for e in tables["employees"]}
    staff = set()
    for order in found["order_headers"]:
        at = order["employee_id"]
        while at in manager and at not in staff:
            staff.add(at)
            at = manager[at]
    found["employees"] = keep("employees", "employee_id", staff)
    found["shippers"] = keep("shippers", "shipper_id", {o["ship_via"] for o in found["order_headers"]})
    found["products"] = keep("products", "product_id", {d["product_id"] for d in found["order_details"]})
    found["suppliers"] = keep("suppliers", "supplier_id", {p["supplier_id"] for p in found["products"]})
    return found


@pytest.mark.parametrize("share", [0, 0.1, 0.5, 1])
def test_copy_holds_everything_that_the_drawn_customers_refer_to(spark, data_root, scratch, share):
    tables = order_tables(spark, f"{data_root}/sf0.001")
    copy = practice.write_practice_database(spark, tables, f"{scratch}/copy", share, seed=3)
    plain = {name: rows(table) for name, table in tables.items()}
    drawn = {row["customer_id"] for row in rows(copy["customers"])}
    assert len(drawn) == math.ceil(round(share * len({c["customer_id"] for c in plain["customers"]}), 6))
    expected = expected_copy(plain, drawn)
    for name in ORDER_TABLES:
        assert copy[name].schema == tables[name].schema
        assert Counter(map(str, rows(copy[name]))) == Counter(map(str, expected[name])), name
    counted = {(r["table_name"], r["id"]): r["rows"] for r in rows(practice.rows_by_id(copy))}
    assert counted == Counter((name, str(next(iter(row.values())))) for name in ORDER_TABLES for row in expected[name])


def test_managers_that_loop_or_do_not_exist(spark):
    employees = spark.createDataFrame(tiny_school.EMPLOYEES, tiny_school.EMPLOYEE_SCHEMA)
    named = spark.createDataFrame([(3,), (4,), (6,), (77,), (None,)], "employee_id bigint")
    found = sorted(row["employee_id"] for row in practice.with_managers(employees, named).collect())
    assert found == [1, 2, 3, 4, 5, 6]


def test_draw_depends_on_seed_only(spark):
    ids = spark.range(9000).selectExpr("cast(id as string) AS customer_id")
    shuffled = ids.union(ids.limit(50)).repartition(7).orderBy("customer_id")

    def draw(table, seed):
        return {row[0] for row in practice.draw_exactly(table, 0.3, seed).collect()}

    first = draw(ids, 1)
    assert len(first) == 2700
    assert draw(shuffled, 1) == first
    # Two independent draws share about 810 of 2,700.
    assert 650 < len(first & draw(ids, 2)) < 970
    assert draw(ids.limit(0), 1) == set()
    with pytest.raises(ValueError, match="share"):
        practice.draw_exactly(ids, 1.5, 1)


def test_stored_sales_are_read_by_order_without_a_shuffle(spark, scratch):
    tables = order_tables(spark, tiny_school.write_school(spark, f"{scratch}/school"))
    name = f"sales_{scratch.rsplit('-', 1)[1]}"
    stored = sales_mart.write_sales_mart(spark, sales_mart.sales_mart(tables), name, f"{scratch}/sales", buckets=4)
    found = {(r.order_id, r.product_id): r for r in stored.collect()}
    assert set(found) == {(10, 1), (10, 2), (11, 1)}  # the line of order 12 has a negative quantity
    assert found[10, 1].net == 32.4
    assert (found[11, 1].customer_country, found[11, 1].supplier_country, found[11, 1].shipper) == ("avaria", "y", "Slow")
    plan = stored.groupBy("order_id").sum("net")._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


def test_countries_without_case_and_padding(spark):
    texts = spark.createDataFrame([(" Avaria\t",), ("AVARIA\r\n",), (" \n",), ("",), (None,)], "country string")
    assert [row[0] for row in texts.select(sales_mart.plain_country(texts.country)).collect()] == ["avaria", "avaria", None, None, None]
