"""Verdicts for hand-made answers that reach every grading rule."""

import pytest

from sqlmarker import jobs
from sqlmarker.plans.compare import compare_results
from sqlmarker.plans.execution import ResultStore, StatementRunner, StatementRunStopped, StatementTimeout, is_statement_fault, run_statements, snapshot_results

from tiny_school import EXPECTED, write_school


@pytest.fixture(scope="module")
def school(spark, tmp_path_factory):
    return write_school(spark, str(tmp_path_factory.mktemp("school")))


def _verdicts(df):
    return {(r.submission_id, r.question): (r.status, r.verdict, r.reason) for r in df.collect()}


def test_grade_all_assignments(spark, school):
    detail = jobs.grade_all(spark, school)
    got = _verdicts(detail)
    assert got == EXPECTED
    assert detail.count() == len(EXPECTED)


def test_grade_cohort_one_assignment(spark, school):
    got = _verdicts(jobs.grade_cohort(spark, school, assignment=1))
    assert got == {k: v for k, v in EXPECTED.items() if k[0] != 7}


def test_missing_columns_and_counts(spark, school):
    rows = {(r.submission_id, r.question): r for r in jobs.grade_cohort(spark, school, 1).collect()}
    assert rows[(2, 1)].missing_columns == ["fax"]
    assert rows[(3, 1)].missing_columns == ["city", "fax"]
    assert rows[(3, 1)].same_rows is True
    assert rows[(3, 2)].missing_columns == ["freight", "order_id"]
    assert rows[(3, 2)].same_rows is False
    assert rows[(3, 4)].missing_columns is None
    counts = {(r.submission_id, r.question): (r.key_rows, r.answer_rows) for r in jobs.row_count_match(spark, school).collect()}
    assert counts[(1, 1)] == (4, 4)  # the repeated customer row counts twice
    assert counts[(3, 2)] == (3, 0)
    assert counts[(3, 3)] == (4, None)


def test_ordered_comparison(spark, school):
    same = {(r.submission_id, r.question): r.same_ordered for r in jobs.compare_exact_ordered(spark, school).collect()}
    assert same[(1, 2)] is True and same[(2, 2)] is False and same[(4, 2)] is True
    unordered = {(r.submission_id, r.question): r.same for r in jobs.compare_exact_unordered(spark, school).collect()}
    assert unordered[(2, 2)] is True and unordered[(4, 1)] is False


def test_resume_after_stop_gives_same_table(spark, school):
    with pytest.raises(StatementRunStopped):
        jobs.resume_grading(spark, school, assignment=1, stop_after=3)
    resumed = _verdicts(jobs.resume_grading(spark, school, assignment=1))
    again = jobs.resume_grading(spark, school, assignment=1)
    assert resumed == {k: v for k, v in EXPECTED.items() if k[0] != 7}
    assert again.count() == len(resumed)


def test_summary_and_difficulty(spark, school):
    summary = {(r.assignment, r.student): r for r in jobs.grade_summary(spark, school).collect()}
    ana = summary[(1, "ana")]
    assert ana.submission_id == 8 and (ana.correct, ana.incorrect, ana.unanswered) == (2, 1, 0)
    cy = summary[(1, "cy")]
    assert (cy.review, cy.surplus, cy.incorrect) == (1, 1, 2)
    diff = {(r.assignment, r.question): r for r in jobs.question_difficulty(spark, school).collect()}
    assert set(diff) == {(1, 1), (1, 2), (1, 3)}
    assert diff[(1, 2)].answered == 4


def test_run_statements_once_per_text(spark, school):
    df = jobs.run_statements_job(spark, school)
    statements = [r.statement for r in df.collect()]
    assert len(statements) == len(set(statements))
    by_text = {r.statement: r for r in df.collect()}
    assert by_text["USE shop"].status == "no_result"
    assert by_text["SELEC order_id FROM order_headers"].status == "error"
    assert by_text["SELECT 1"].columns == ["1"] and by_text["SELECT 1"].row_count == 1


def test_a_slow_statement_is_not_stored_as_an_error(spark, scratch):
    slow = "SELECT sum(a.id * b.id % 7) AS s FROM range(400000) a JOIN range(4000) b ON a.id > b.id"
    statements = spark.createDataFrame([(slow,)], "statement string")
    store = ResultStore(spark, scratch)
    with pytest.raises(StatementTimeout, match="range"):
        run_statements(spark, statements, store, timeout_seconds=0.05)
    assert store.outcomes().count() == 0
    assert [row.status for row in run_statements(spark, statements, store).collect()] == ["ok"]


def test_only_faults_of_a_statement_count_as_its_error(spark, scratch):
    faulty = ["SELECT 1 / 0", "SELECT CAST('x' AS INT)", "SELECT nothing", "SELEC 1", "SELECT id, 10 / (id - 5) FROM range(10)"]
    found = run_statements(spark, spark.createDataFrame([(text,) for text in faulty], "statement string"), ResultStore(spark, scratch))
    assert [row.status for row in found.collect()] == ["error"] * len(faulty)
    assert not is_statement_fault(RuntimeError("Job aborted due to stage failure: executor 3 lost"))


def test_no_answer_stops_the_others(spark, scratch):
    """Answers that fail in ways for which Spark names no cause of the statement's own."""
    faulty = [
        "SELECT id FROM range(9) WHERE CAST(id AS string) RLIKE '('",
        "SELECT sequence(1, 10000000000 + id) FROM range(2)",
        "SELECT array_repeat(id, 2147483647) FROM range(2)",
        "(" * 6000 + "SELECT 1" + ")" * 6000,
    ]
    texts = [*faulty, "SELECT 1 AS one", "SELEC 1", "SELECT missing FROM range(1)", ""]
    found = run_statements(spark, spark.createDataFrame([(text,) for text in texts], "statement string"), ResultStore(spark, scratch))
    found = {row.statement: row for row in found.collect()}
    assert {text for text, row in found.items() if row.status == "error"} == set(texts) - {"SELECT 1 AS one"}
    assert {text for text, row in found.items() if row.syntax_error} == {"SELEC 1", ""}
    assert "missing" in found["SELECT missing FROM range(1)"].error_text and "SELEC" in found["SELEC 1"].error_text


def test_a_lost_executor_is_never_an_answers_fault(spark, scratch):
    runner = StatementRunner(spark, ResultStore(spark, scratch))
    lost = RuntimeError("Job aborted due to stage failure: ExecutorLostFailure (executor 3 exited)")
    with pytest.raises(RuntimeError, match="ExecutorLost"):
        runner.blamed(lost, lambda: None, "r", "SELECT 1")
    assert runner.blamed(RuntimeError("unclear"), lambda: "second try", "r", "SELECT 1") == "second try"


def test_stored_grading_is_read_until_a_table_changes(spark, scratch):
    school = write_school(spark, scratch)
    first = jobs.grade_all(spark, school)
    assert jobs.grade_all(spark, school).inputFiles() == first.inputFiles()
    customers = spark.read.parquet(f"{school}/customers.parquet").collect()
    spark.createDataFrame(customers[:1], spark.read.parquet(f"{school}/customers.parquet").schema).write.mode("overwrite").parquet(f"{school}/customers.parquet")
    assert jobs.grade_all(spark, school).inputFiles() != first.inputFiles()


def test_texts_that_start_like_no_query_never_reach_the_driver(spark, scratch, monkeypatch):
    """Their outcomes are those that planning them gives; names and texts are made up."""
    texts = ["ana7 answer SELECT 1", "briñulo SELECT 'a", "SELEC 1", "_x", "explain select 1", "x ) ; (select 1", "use shop", "Drop table customers"]
    planned = ["FROM range(1)", "VALUES (1)", "table nowhere", "x reflect('a', 'b')", "1.5 x", "(SELECT 1)", "/* a */ SELECT 2", "with a as (select 1) select * from a", ""]
    runner, seen = StatementRunner(spark, ResultStore(spark, f"{scratch}/plain")), []
    command = lambda text: "command" if text.split()[0].lower() in ("use", "drop") else None
    want = {text: runner.plan("", text, command(text))[1:] for text in texts}
    plan = StatementRunner.plan
    monkeypatch.setattr(StatementRunner, "plan", lambda self, rid, statement, command: seen.append(statement) or plan(self, rid, statement, command))
    found = run_statements(spark, spark.createDataFrame([(text,) for text in texts + planned], "statement string"), ResultStore(spark, scratch)).collect()
    assert sorted(seen) == sorted(planned)
    assert {row.statement: tuple(row)[1:] for row in found if row.statement in want} == want
    assert {row.statement for row in found} == {*texts, *planned}


def test_comments_without_a_query_never_reach_the_driver(spark, scratch, monkeypatch):
    """Pasted output after `--` has the outcome that planning it gives; the texts are made up."""
    texts = ["-- result pasted below | Ba | 'Fa", "--", "  -- reflect('x')", "-- a /* b"]
    planned = ["-- a\nSELECT 1", "-- ends with \\", "- 1"]
    runner, seen = StatementRunner(spark, ResultStore(spark, f"{scratch}/plain")), []
    want = {text: runner.plan("", text, None)[1:] for text in texts}
    plan = StatementRunner.plan
    monkeypatch.setattr(StatementRunner, "plan", lambda self, rid, statement, command: seen.append(statement) or plan(self, rid, statement, command))
    found = run_statements(spark, spark.createDataFrame([(text,) for text in texts + planned], "statement string"), ResultStore(spark, scratch)).collect()
    assert sorted(seen) == sorted(planned)
    assert {row.statement: tuple(row)[1:] for row in found if row.statement in want} == want


def test_only_rows_of_results_that_may_be_equal_are_compared(spark, scratch, monkeypatch):
    """A result shared by answer and key is equal without reading it; others are read only if their fingerprints agree."""
    store = ResultStore(spark, scratch)
    texts = {
        "key": "SELECT id FROM range(0, 50, 1, 3) ORDER BY id",
        "same": "SELECT id FROM range(0, 50, 1, 7) WHERE id >= 0 ORDER BY id",
        "turned": "SELECT id FROM range(50) ORDER BY id DESC",
        "other": "SELECT id + 1 AS id FROM range(50)",
    }
    run_statements(spark, spark.createDataFrame([(text,) for text in texts.values()], "statement string"), store)
    results = snapshot_results(store)
    rid = {row.statement: row.rid for row in results.collect()}
    rid = {name: rid[text] for name, text in texts.items()}
    read, rows = [], ResultStore.rows
    monkeypatch.setattr(ResultStore, "rows", lambda self, rids=None: read.append(rids) or rows(self, rids))
    pairs = spark.createDataFrame([(rid[name], rid["key"], True) for name in texts], "a string, k string, ordered boolean")
    found = {row.a: (row.same, row.same_ordered) for row in compare_results(pairs, results, store).collect()}
    assert {name: found[rid[name]] for name in texts} == {"key": (True, True), "same": (True, True), "turned": (True, False), "other": (False, False)}
    assert [set(rids) for rids in read] == [{rid["key"], rid["same"], rid["turned"]}]
