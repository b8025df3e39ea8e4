"""Reading submitted files, feedback on answers, shared wrong results, second databases and key upkeep."""

import os

import pytest
from tiny_school import write_school
from sqlmarker.plans.execution import ResultStore
from sqlmarker.plans.key_versions import refresh_keys, row_differences, stored_keys, stored_rows
from sqlmarker.sources.submission_files import source_submission_files


@pytest.fixture(scope="module")
def school(spark, tmp_path_factory):
    return write_school(spark, str(tmp_path_factory.mktemp("school")))


def test_files_are_read_whatever_their_names(spark, scratch):
    # Names and contents are made up for the test.
    names = ["a b.sql", "50%20#1+2.txt", "żółć é.SQL", "new\nline", " x ", "a:b.sql", "x=1", "q?*[a]{b}", ".hidden", "_draft=1.sql"]
    for number, name in enumerate(names):
        os.makedirs(f"{scratch}/{number % 2 + 1}/{number}")
        with open(f"{scratch}/{number % 2 + 1}/{number}/{name}", "wb") as file:
            file.write(b"\xff\x00" * number)
    os.utime(f"{scratch}/1/0/{names[0]}", (1_700_000_000, 1_700_000_000))
    found = source_submission_files(spark, f"file://{scratch}").collect()
    assert {(row.submission_id, row.assignment, row.file_name, bytes(row.content)) for row in found} == {
        (number, number % 2 + 1, name, b"\xff\x00" * number) for number, name in enumerate(names[:-2])
    }
    first = next(row for row in found if row.submission_id == 0)
    assert first.submitted_at.replace(microsecond=0) == spark.sql("SELECT CAST(timestamp_seconds(1700000000) AS timestamp_ntz)").first()[0]
    assert sorted(map(str, source_submission_files(spark, scratch).collect())) == sorted(map(str, found))
    os.makedirs(f"{scratch}/empty")
    assert source_submission_files(spark, f"{scratch}/empty").collect() == []


def test_only_stale_keys_are_replaced(spark, scratch):
    questions = spark.createDataFrame(
        [(1, 1, "SELECT n, t FROM things", False), (1, 2, "SELECT 7 AS seven", False), (2, 1, "SELECT n FROM things WHERE n > 1 ORDER BY n", True)],
        "assignment int, question int, sql string, ordered boolean",
    )

    def refresh(run, rows):
        spark.createDataFrame(rows, "n int, t string").createOrReplaceTempView("things")
        report = refresh_keys(spark, questions, ResultStore(spark, f"{scratch}/{run}"), f"{scratch}/keys").collect()
        return {(row.assignment, row.question): tuple(row)[2:] for row in report}

    refresh(0, [(1, "a"), (1, "a"), (2, None)])
    versions = {(row.assignment, row.question): row.version for row in stored_keys(spark, f"{scratch}/keys").collect()}
    assert refresh(1, [(1, "a"), (2, "null"), (1, "b")]) == {(1, 1): (3, 3, 2, 2, True), (1, 2): (1, 1, 0, 0, False), (2, 1): (1, 1, 0, 0, False)}
    now = {(row.assignment, row.question): row.version for row in stored_keys(spark, f"{scratch}/keys").collect()}
    assert {key for key in now if now[key] != versions[key]} == {(1, 1)}
    assert not any(row[-1] for row in refresh(2, [(1, "b"), (2, "null"), (1, "a")]).values())
    assert refresh(3, [(1, "b")])[2, 1] == (1, 0, 1, 0, True)
    assert {tuple(row.cells) for row in stored_rows(spark, f"{scratch}/keys").collect()} == {("1", "b"), ("7",)}


def test_row_differences_count_repeats(spark):
    table = lambda rows: spark.createDataFrame([(1, 1, cells) for cells in rows], "assignment int, question int, cells array<string>")
    before, after = [["a"], ["a"], [None], [""]], [["a"], [None], [None], ["b"]]
    assert [tuple(row) for row in row_differences(table(before), table(after)).collect()] == [(1, 1, 2, 2)]
