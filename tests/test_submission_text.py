"""Cutting uploaded files into answers, with the edge cases of the file format."""

import pytest
from pyspark.sql import functions as F

from sqlmarker.functions.sql_dialect import UnsafeStatement, case_insensitive_literals, prepare_query
from sqlmarker.functions.submission_text import (
    after_first_hash,
    cut_answers,
    display_name,
    flatten_whitespace,
    leading_command,
    student_from_file_name,
)


def _one(spark, expr, value, schema="s string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("s")).alias("r")).first()["r"]


def test_flatten_whitespace(spark):
    assert _one(spark, flatten_whitespace, "a\tb\r\nc") == "a b  c"
    assert _one(spark, flatten_whitespace, " \n\t x  ") == "x  "


@pytest.mark.parametrize(
    "text, answers",
    [
        ("pre/*1*/ A /*2*/ B", [" A ", " B"]),
        ("/*name*//*1*/ A", ["", " A"]),
        ("/*1*/ A /*end*/", [" A ", ""]),
        ("/*1*/ A; B;", [" A; B;"]),
        ("SELECT 1", []),
        ("/*1*/ A */ B", [" A */ B", " B"]),
        ("/*/x", ["x"]),
    ],
)
def test_cut_answers(spark, text, answers):
    assert _one(spark, cut_answers, text) == answers


def test_cut_answers_long_pasted_output(spark):
    text = "/*1*/ SELECT 1 /*2*/ SELECT 2 " + ("| 42 | output line |" * 20000)
    got = _one(spark, cut_answers, text)
    assert len(got) == 2 and got[1].endswith("output line |")


def test_after_first_hash(spark):
    assert _one(spark, after_first_hash, "note # SELECT 1") == " SELECT 1"
    assert _one(spark, after_first_hash, "SELECT 'Brand#1'") == "1'"
    assert _one(spark, after_first_hash, "SELECT 1") == "SELECT 1"


def test_student_names(spark):
    assert _one(spark, student_from_file_name, "mcKay_late_7.sql") == "mcKay"
    assert _one(spark, student_from_file_name, "plain.sql") is None
    assert _one(spark, student_from_file_name, "_x_y.sql") is None
    assert _one(spark, display_name, "mcKay") == "Mckay"
    assert _one(spark, display_name, "élodie") == "Élodie"


def test_leading_command(spark):
    assert _one(spark, leading_command, "  use shop") == "USE"
    assert _one(spark, leading_command, "DROP TABLE x") == "DROP"
    assert _one(spark, leading_command, "SELECT 1") is None
    assert _one(spark, leading_command, "settle") is None


def test_dialect_literals_and_like():
    sql = "SELECT a FROM t WHERE b = 'X' AND c LIKE '%y%' AND d > DATE '2020-01-01' AND e = `LIKE`"
    out = case_insensitive_literals(sql)
    assert "'X' COLLATE UTF8_LCASE" in out
    assert "ILIKE '%y%' COLLATE UTF8_LCASE" in out
    assert "DATE '2020-01-01' COLLATE" not in out
    assert "`LIKE`" in out


@pytest.mark.parametrize("name", ["`reflect`", "builtin.`Java_Method`", "`system`.`builtin`.`try_reflect` ", "reflect/**/", "IDENTIFIER('ref' || 'lect')"])
def test_prepare_query_refuses_reflection_by_any_name(name):
    with pytest.raises(UnsafeStatement):
        prepare_query(f"SELECT {name}('java.util.UUID', 'randomUUID')")


def test_prepare_query_refuses_reflection():
    with pytest.raises(UnsafeStatement):
        prepare_query("SELECT reflect('java.lang.System', 'exit', '0')")
    with pytest.raises(ValueError):
        prepare_query("  ;  ")


def test_commands_never_change_tables(spark):
    spark.createDataFrame([(1,)], "x int").createOrReplaceTempView("guarded")
    for text in ["DROP VIEW guarded", "CREATE TABLE z AS SELECT 1", "INSERT INTO guarded VALUES (2)"]:
        with pytest.raises(Exception):
            spark.sql(prepare_query(text))
    assert spark.table("guarded").count() == 1


def test_case_insensitive_match_keeps_exact_groups(spark):
    spark.createDataFrame([("Velmora",), ("VELMORA",), (" Velmora",), (None,)], "city string").createOrReplaceTempView(
        "places"
    )
    rows = spark.sql(prepare_query("SELECT city FROM places WHERE city = 'velmora'")).collect()
    assert sorted(r.city for r in rows) == ["VELMORA", "Velmora"]
    groups = spark.sql(prepare_query("SELECT city, count(*) AS n FROM places GROUP BY city")).count()
    assert groups == 4
