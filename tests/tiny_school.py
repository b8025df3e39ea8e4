"""A tiny order database and homework cohort, made up for the tests.

Names, cities and file contents are invented; one customer row is repeated
verbatim and one file is Latin-1 encoded on purpose.
"""

import datetime as dt
from decimal import Decimal

T = dt.datetime

CUSTOMERS = [
    ("ALFKI", "Alpha Foods", "Ana Lind", "Sales Manager", "1 Road", "Velmora", None, "01234", "Belmora", "1", "F-1"),
    ("BERGS", "Berg Shop", "Bo Berg", "Owner", "2 Road", "KALOTOR", None, None, "Avaria", "2", None),
    ("CACTU", "Cactus Co", None, "sales agent", "3 Road", " Velmora", "R", "5", "Avaria", "3", ""),
    ("DUMON", "Du Monde", "Di Mon", "Marketing Manager", "4 Road", None, None, "7", "Estrel", "4", "F-4"),
    ("DUMON", "Du Monde", "Di Mon", "Marketing Manager", "4 Road", None, None, "7", "Estrel", "4", "F-4"),
]
CUSTOMER_SCHEMA = (
    "customer_id string, company_name string, contact_name string, contact_title string, address string, "
    "city string, region string, postal_code string, country string, phone string, fax string"
)
SUPPLIERS = [(1, "Sup A", "Ann", "Sales Rep", "X", None, "Y", "1", None, None)]
SUPPLIER_SCHEMA = (
    "supplier_id bigint, company_name string, contact_name string, contact_title string, city string, "
    "region string, country string, phone string, fax string, homepage string"
)
EMPLOYEES = [
    (1, "Head", "Hana", "CEO", "Ms.", T(1970, 1, 1), T(2000, 1, 1), "C", "D", None),
    (2, "Mid", "Milo", "Rep", "Mr.", T(1980, 1, 1), T(2010, 1, 1), "C", "D", 1),
    (3, "Low", "Lia", "Rep", None, None, T(2015, 1, 1), "C", "D", 2),
    (4, "Loop", "Lou", "Rep", "Mr.", None, T(2016, 1, 1), "C", "D", 5),
    (5, "Loop", "Lee", "Rep", "Mr.", None, T(2016, 1, 1), "C", "D", 4),
    (6, "Lost", "Lex", "Rep", "Mr.", None, T(2016, 1, 1), "C", "D", 99),
]
EMPLOYEE_SCHEMA = (
    "employee_id bigint, last_name string, first_name string, title string, title_of_courtesy string, "
    "birth_date timestamp_ntz, hire_date timestamp_ntz, city string, country string, reports_to bigint"
)
SHIPPERS = [(1, "Fast", "1"), (2, "Slow", None)]
SHIPPER_SCHEMA = "shipper_id bigint, company_name string, phone string"
PRODUCTS = [
    (1, "Tea", 1, "Drinks", "1 box", Decimal("18.0000"), 10, 0, 5, False),
    (2, "Jam", 1, "Food", "1 jar", Decimal("25.5000"), 0, 10, 5, False),
]
PRODUCT_SCHEMA = (
    "product_id bigint, product_name string, supplier_id bigint, category string, quantity_per_unit string, "
    "unit_price decimal(19,4), units_in_stock int, units_on_order int, reorder_level int, discontinued boolean"
)
ORDER_HEADERS = [
    (10, "ALFKI", 2, T(2020, 1, 1), T(2020, 1, 9), T(2020, 1, 5), 1, Decimal("5.0000"), "n", "a", "Velmora", None, "1", "Norrhavn"),
    (11, "BERGS", 3, T(2020, 2, 1), T(2020, 2, 9), None, 2, Decimal("7.5000"), "n", "a", "Kalotor", None, "1", "Jorvik"),
    (12, None, 1, T(2020, 3, 1), T(2020, 3, 9), T(2020, 3, 2), 99, Decimal("7.5000"), "n", "a", "Z", None, "1", "X"),
]
ORDER_HEADER_SCHEMA = (
    "order_id bigint, customer_id string, employee_id bigint, order_date timestamp_ntz, required_date timestamp_ntz, "
    "shipped_date timestamp_ntz, ship_via bigint, freight decimal(19,4), ship_name string, ship_address string, "
    "ship_city string, ship_region string, ship_postal_code string, ship_country string"
)
ORDER_DETAILS = [
    (10, 1, Decimal("18.0000"), 2, Decimal("0.10")),
    (10, 2, Decimal("25.5000"), 1, Decimal("0.00")),
    (11, 1, Decimal("18.0000"), 3, Decimal("0.05")),
    (12, 2, Decimal("20.0000"), -1, Decimal("0.00")),
]
ORDER_DETAIL_SCHEMA = "order_id bigint, product_id bigint, unit_price decimal(19,4), quantity int, discount decimal(4,2)"
ASSIGNMENTS = [
    (1, "Single-table queries", T(2025, 2, 3, 9), T(2025, 2, 17, 23, 59)),
    (2, "Joins", T(2025, 3, 3, 9), T(2025, 3, 17, 23, 59)),
]
ASSIGNMENT_SCHEMA = "assignment int, title string, opens_at timestamp_ntz, due_at timestamp_ntz"
Q1 = "SELECT company_name, city, fax FROM customers WHERE fax IS NOT NULL;"
Q2 = "SELECT order_id, freight FROM order_headers ORDER BY freight DESC, order_id;"
Q3 = "SELECT DISTINCT contact_title FROM customers;"
QUESTIONS = [(1, 1, Q1, False), (1, 2, Q2, True), (1, 3, Q3, False)]
QUESTION_SCHEMA = "assignment int, question int, sql string, ordered boolean"


def _file(*answers, header="-- homework\r\n"):
    body = header + "".join(f"/* Q{i + 1} */\r\n{a}\r\n\r\n" for i, a in enumerate(answers))
    return body.encode("utf-8")


FILES = {
    1: ("ana_hw1.sql", 1, T(2025, 2, 10), _file(Q1, Q2, Q3)),
    2: ("bo_hw1.txt", 1, T(2025, 2, 11), _file(
        "SELECT company_name, city FROM customers WHERE fax IS NOT NULL",
        "SELECT order_id, freight FROM order_headers ORDER BY freight, order_id",
        "SELECT DISTINCT contact_title AS CONTACT_TITLE FROM customers",
    )),
    3: ("cy_hw1.SQL", 1, T(2025, 2, 20), _file(
        "SELECT company_name FROM customers WHERE fax IS NOT NULL",
        "SELEC order_id FROM order_headers",
        "USE shop;",
        "SELECT 1",
    )),
    4: ("di_hw1.sql.txt", 1, T(2025, 2, 12), _file(
        "SELECT 'x' AS company_name, city, fax FROM customers WHERE fax IS NOT NULL",
        "select order_id, freight from order_headers order by freight desc, order_id",
        "SELECT contact_title FROM customers",
    )),
    5: ("ed_hw1.sql", 1, T(2025, 2, 12), "/* Q1 */ SELECT 'café' FROM customers".encode("latin-1")),
    6: (".DS_Store", 1, T(2025, 2, 12), b"\x00\x01\xff"),
    7: ("fay_hw2.sql", 2, T(2025, 3, 12), _file("SELECT 1")),
    8: ("ana_hw1_v2.sql", 1, T(2025, 2, 15), _file(Q1, "-- skip\nSELECT order_id FROM order_headers", Q3)),
}
SUBMISSION_SCHEMA = "submission_id bigint, assignment int, file_name string, submitted_at timestamp_ntz, content binary"

# (submission_id, question) -> (status, verdict, reason)
EXPECTED = {
    (1, 1): ("ok", "CORRECT", "exact"),
    (1, 2): ("ok", "CORRECT", "exact"),
    (1, 3): ("ok", "CORRECT", "exact"),
    (2, 1): ("ok", "CORRECT", "waived"),
    (2, 2): ("ok", "CORRECT", "shape"),
    (2, 3): ("ok", "CORRECT", "shape"),
    (3, 1): ("ok", "INCORRECT", "mismatch"),
    (3, 2): ("error", "INCORRECT", "mismatch"),
    (3, 3): ("no_result", "MANUAL_REVIEW", "no_result"),
    (3, 4): ("ok", "NO_KEY", "surplus"),
    (4, 1): ("ok", "CORRECT", "shape"),
    (4, 2): ("ok", "CORRECT", "exact"),
    (4, 3): ("ok", "INCORRECT", "mismatch"),
    (5, 1): ("no_result", "MANUAL_REVIEW", "no_result"),
    (7, 1): ("ok", "NO_KEY", "surplus"),
    (8, 1): ("ok", "CORRECT", "exact"),
    (8, 2): ("error", "INCORRECT", "mismatch"),
    (8, 3): ("ok", "CORRECT", "exact"),
}


def write_school(spark, folder):
    """Write every table of the tiny school as Parquet below `folder`; returns `folder`."""
    tables = {
        "customers": (CUSTOMERS, CUSTOMER_SCHEMA),
        "suppliers": (SUPPLIERS, SUPPLIER_SCHEMA),
        "employees": (EMPLOYEES, EMPLOYEE_SCHEMA),
        "shippers": (SHIPPERS, SHIPPER_SCHEMA),
        "products": (PRODUCTS, PRODUCT_SCHEMA),
        "order_headers": (ORDER_HEADERS, ORDER_HEADER_SCHEMA),
        "order_details": (ORDER_DETAILS, ORDER_DETAIL_SCHEMA),
        "assignments": (ASSIGNMENTS, ASSIGNMENT_SCHEMA),
        "questions": (QUESTIONS, QUESTION_SCHEMA),
        "submissions": (
            [(i, a, n, t, bytearray(c)) for i, (n, a, t, c) in FILES.items()]
            + [(1, 1, FILES[1][0], FILES[1][2], bytearray(FILES[1][3]))],
            SUBMISSION_SCHEMA,
        ),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder
