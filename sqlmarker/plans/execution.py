"""Evaluating a table of SQL statements on Spark and storing every result.

Spark plans SQL only on the driver, so statements are planned there one by
one; their execution, the rendering of rows as text and the writes all run on
executors.  The work grows with the number of *distinct* statements, not with
students: the distinct texts are computed by Spark and streamed to the driver
with `toLocalIterator`, and each is evaluated once.  Commands, comments without
a query, and texts whose first word starts no query (a name before the answer,
say), never reach the driver: their number grows with the students, and their
outcome follows from how they start.

Each statement runs in its own job, inside its own `try`, so a statement that
fails only at execution (a bad cast, a division by zero) cannot fail the
batch.  Several statements run at once from a small thread pool, which keeps
the cluster busy while the driver plans the next one.  There is no time limit
unless the caller sets one; then a watcher cancels the jobs (by job tag) of a
statement that runs longer, and the run ends without an outcome for it.

Storage, below one root folder:

* `results/rid=r<sha256>/` -- the rows of one result: `mid` (a row id that
  increases in result order) and `cells` (array<string>);
* `outcomes/batch=<id>/` -- one row per finished statement: rid, statement,
  status (ok / error / no_result), error_class, the result labels,
  result_rid, the rid under which its rows are stored, and for errors whether
  the text is no well-formed query and what went wrong, in words.

Texts that differ only in spelling (keyword case, spacing, a redundant
parenthesis) usually analyse to the same plan.  Before executing, each
statement is analysed on the driver and its canonical plan compared with the
plans already run (`DataFrame.semanticHash` / `sameSemantics`); a statement
with the same plan and the same labels reuses that result instead of running
again.

A statement counts as finished once its outcome row is stored.  Results are
written with overwrite, so a statement cut off by a stop is simply run again
on restart and never leaves duplicate rows.
"""

from __future__ import annotations

import re
import threading
import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException, ParseException, PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sqlmarker.functions.cells import stringify_rows
from sqlmarker.functions.sql_dialect import UnsafeStatement, prepare_query
from sqlmarker.functions.submission_text import leading_command

OUTCOME_SCHEMA = (
    "rid string, statement string, status string, error_class string, columns array<string>, result_rid string, "
    "syntax_error boolean, error_text string"
)
ROWS_SCHEMA = "rid string, mid bigint, cells array<string>"

_LOW_BITS = (1 << 33) - 1


class StatementRunStopped(RuntimeError):
    """Raised when a run is stopped on purpose after a number of statements."""


def statement_id(statement) -> "F.Column":
    """Result id of a statement: the SHA-256 of its normalised text."""
    return F.sha2(statement, 256)


class ResultStore:
    """Folders holding statement outcomes and result rows under one root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.results = f"{self.root}/results"
        self.outcomes_path = f"{self.root}/outcomes"

    def result_path(self, rid: str) -> str:
        return f"{self.results}/rid=r{rid}"

    def _read(self, path: str, schema: str) -> DataFrame | None:
        try:
            return self.spark.read.option("basePath", path).parquet(path)
        except AnalysisException:
            return None

    def outcomes(self) -> DataFrame:
        """Outcome rows of every finished statement (one per rid)."""
        df = self._read(self.outcomes_path, OUTCOME_SCHEMA)
        if df is None:
            return self.spark.createDataFrame([], OUTCOME_SCHEMA)
        return df.drop("batch").dropDuplicates(["rid"])

    def rows(self, rids: list[str] | None = None) -> DataFrame:
        """Stored result rows: rid, mid, cells; with ``rids``, only the folders of those results are read."""
        df = self._read(self.results, ROWS_SCHEMA)
        if df is None:
            return self.spark.createDataFrame([], ROWS_SCHEMA)
        if rids is not None:
            df = df.where(F.col("rid").isin([f"r{rid}" for rid in rids]))
        return df.select(F.expr("substr(rid, 2)").alias("rid"), "mid", "cells")

    def write_outcomes(self, outcomes: list[tuple]) -> None:
        if not outcomes:
            return
        batch = self.spark.createDataFrame(outcomes, OUTCOME_SCHEMA)
        batch.coalesce(1).write.mode("overwrite").parquet(f"{self.outcomes_path}/batch={uuid.uuid4().hex}")


def _error_class(exc: BaseException) -> str:
    if isinstance(exc, PySparkException):
        cond = exc.getCondition()
        if cond:
            return cond
    java = getattr(exc, "java_exception", None)
    if java is not None:
        while java.getCause() is not None:
            java = java.getCause()
        return java.getClass().getSimpleName()
    return type(exc).__name__


def error_text(exc: BaseException) -> str:
    """What went wrong in one line, with the part of the statement that caused it where Spark names one."""
    parts = [context.fragment() for context in exc.getQueryContext()] if isinstance(exc, PySparkException) else []
    said = next((line for line in str(exc).splitlines() if line.strip()), _error_class(exc))
    said = re.sub(r"^\[[\w.]+\] |\s*SQLSTATE: \w+.*$", "", said.strip())
    said = said if getattr(exc, "java_exception", None) is None else _error_class(exc)
    # What was added to the text before it ran is not the student's.
    part = _ADDED.sub("", parts[0]).strip() if parts and parts[0] else ""
    return f"{said} At: {part}" if part else said


def failed(rid: str, statement: str, error_class: str, text: str, syntax: bool = False) -> tuple:
    return (rid, statement, "error", error_class, [], None, syntax, text)


# SQLSTATE classes of faults that lie in a statement or in the values it computes:
# unsupported, wrong row count, bad data, bad syntax or name, raised by the statement.
_STATEMENT_FAULTS = {"0A", "21", "22", "42", "54", "P0"}
# Failures of the machines or the storage; no statement is ever blamed for them.
_OUTER_FAULTS = re.compile(
    r"ExecutorLost|[Ll]ost executor|executor.{0,40} exited|No space left|quota exceeded|Stage cancelled because SparkContext"
    r"|SparkContext (was|has been) shut ?down|stopped SparkContext|MetadataFetchFailed|Connection refused"
)
# Every query that Spark reads starts with one of these words (or a parenthesis).
_QUERY_WORDS = ("SELECT", "WITH", "FROM", "VALUES", "TABLE", "MAP", "REDUCE")
_ADDED = re.compile(r" COLLATE UTF8_LCASE")


def is_statement_fault(exc: BaseException) -> bool:
    """Whether the statement is to blame, not a lost executor, a full disk or the like."""
    if isinstance(exc, AnalysisException):  # includes parse errors
        return True
    return bool(_STATEMENT_FAULTS & set(re.findall(r"SQLSTATE: (\w\w)", str(exc))))


class StatementTimeout(RuntimeError):
    """A statement ran longer than the caller allows; nothing is stored for it."""


class StatementRunner:
    """Plans statements, runs one per distinct plan and stores their rows."""

    def __init__(self, spark: SparkSession, store: ResultStore, timeout_seconds: float | None = None):
        self.spark = spark
        self.store = store
        self.timeout_seconds = timeout_seconds
        # (semantic hash, labels) -> [(result rid, DataFrame)] of plans already executed.
        self._executed: dict[tuple, list[tuple[str, DataFrame]]] = {}

    def plan(self, rid: str, statement: str, command: str | None):
        """Analyse a statement: an outcome tuple when it cannot run, else its DataFrame."""
        if command:
            # Commands are never handed to Spark: they would change the tables.
            return (rid, statement, "no_result", "command", [], None, None, None)
        if not statement.strip():
            return failed(rid, statement, "blank", "The answer is blank.", syntax=True)
        try:
            return self.spark.sql(prepare_query(statement))
        except UnsafeStatement:
            return failed(rid, statement, "unsafe", "The answer calls a function that is not allowed.")
        except ValueError:
            return failed(rid, statement, "blank", "The answer is blank.", syntax=True)
        except Exception as exc:
            return self.blamed(exc, lambda: self.spark.sql(prepare_query(statement)), rid, statement)

    def blamed(self, exc: Exception, again, rid: str, statement: str):
        """The outcome of a statement that failed with ``exc``, or what ``again`` returns if that succeeds.

        Where Spark does not say that the statement is to blame, a trivial query that
        writes to the store must succeed and the statement fail the same way once more.
        Anything else is raised: it may be a lost executor or a full disk.
        """
        if not is_statement_fault(exc):
            if _OUTER_FAULTS.search(str(exc)):
                raise exc
            self.spark.range(1).write.mode("overwrite").parquet(f"{self.store.root}/trials/{uuid.uuid4().hex}")
            try:
                return again()
            except Exception as second:
                if _OUTER_FAULTS.search(str(second)) or _error_class(second) != _error_class(exc):
                    raise
        return failed(rid, statement, _error_class(exc), error_text(exc), isinstance(exc, ParseException))

    def executed_result(self, df: DataFrame) -> str | None:
        """The rid of an executed statement with the same plan and labels, if any."""
        try:
            key = (df.semanticHash(), tuple(df.columns))
        except Exception:
            return None
        for result_rid, other in self._executed.get(key, []):
            try:
                if df.sameSemantics(other):
                    return result_rid
            except Exception:
                continue
        return None

    def remember(self, rid: str, df: DataFrame) -> None:
        try:
            key = (df.semanticHash(), tuple(df.columns))
        except Exception:
            return
        self._executed.setdefault(key, []).append((rid, df))

    def execute(self, rid: str, statement: str, df: DataFrame) -> tuple:
        """Run one planned statement and write its rows under its rid.

        Only faults of the statement become its outcome (see ``blamed``).  Any other failure
        ends the run, and a restart evaluates the statement again.
        """
        sc = self.spark.sparkContext
        tag = f"sqlmarker-{rid[:16]}-{uuid.uuid4().hex[:8]}"
        late, done = threading.Event(), threading.Event()

        def cancel_when_late() -> None:
            if not done.wait(self.timeout_seconds):
                late.set()
                sc.cancelJobsWithTag(tag)
                while not done.wait(0.5):  # jobs of the statement may start after that
                    sc.cancelJobsWithTag(tag)

        try:
            sc.addJobTag(tag)
            if self.timeout_seconds:
                threading.Thread(target=cancel_when_late, daemon=True).start()
            try:
                return self.write_result(rid, statement, df)
            except Exception as exc:
                if late.is_set():
                    raise
                return self.blamed(exc, lambda: self.write_result(rid, statement, df), rid, statement)
        except Exception as exc:
            if late.is_set():
                raise StatementTimeout(f"ran longer than {self.timeout_seconds} seconds: {statement}") from exc
            raise
        finally:
            done.set()
            try:
                sc.removeJobTag(tag)
            except Exception:
                pass

    def write_result(self, rid: str, statement: str, df: DataFrame) -> tuple:
        out = stringify_rows(df).select(F.monotonically_increasing_id().alias("mid"), "cells")
        out.write.mode("overwrite").parquet(self.store.result_path(rid))
        return (rid, statement, "ok", None, list(df.columns), rid, None, None)

    def run_chunk(self, chunk: list, pool: ThreadPoolExecutor) -> list[tuple]:
        planned = list(pool.map(lambda r: (r, self.plan(r["rid"], r["statement"], r["command"])), chunk))
        outcomes: list[tuple] = []
        to_run: list[tuple[str, str, DataFrame]] = []
        shared: list[tuple[str, str, DataFrame, str]] = []
        for row, plan in planned:
            if isinstance(plan, tuple):
                outcomes.append(plan)
                continue
            same = self.executed_result(plan)
            if same is None:
                # A later statement of this chunk may share this plan.
                same = next((r for r, _, d in to_run if _same_plan(plan, d)), None)
            if same is None:
                to_run.append((row["rid"], row["statement"], plan))
            else:
                shared.append((row["rid"], row["statement"], plan, same))
        ran = list(pool.map(lambda t: self.execute(*t), to_run))
        outcomes.extend(ran)
        status_of = {o[0]: o for o in ran}
        for rid, _, plan in to_run:
            if status_of[rid][2] == "ok":
                self.remember(rid, plan)
        for rid, statement, plan, result_rid in shared:
            base = status_of.get(result_rid)
            if base is not None and base[2] != "ok":
                outcomes.append((rid, statement, *base[2:]))
            else:
                outcomes.append((rid, statement, "ok", None, list(plan.columns), result_rid, None, None))
        return outcomes


def stray_first_word(statement) -> "F.Column":
    """The first word of a text if no query starts with it, else NULL.

    A text that is all one `--` comment (pasted output, say) holds no word, so the
    bracket that closes a statement comes first.  Texts that may call a forbidden
    function are left to ``prepare_query``.
    """
    word = F.regexp_extract(statement, r"^\s*([\p{L}_][\p{L}\p{N}_]*)(?=\s|$)", 1)
    stray = (word != "") & ~F.upper(word).isin(*_QUERY_WORDS) & ~statement.rlike(r"(?i)reflect|java_method|identifier|transform")
    # A backslash at the end would continue the comment.
    return F.when(stray, word).when(statement.rlike(r"^\s*--([^\r\n]*[^\s;\\])?\z"), ")")


def outcomes_by_first_word(texts: DataFrame) -> DataFrame:
    """Outcomes of commands and of texts that no query starts like, as ``StatementRunner.plan`` gives them."""
    command = F.col("command").isNotNull()
    said = F.concat(F.lit("Syntax error at or near '"), F.col("stray"), F.lit("'."))
    return texts.where(command | F.col("stray").isNotNull()).select(
        "rid",
        "statement",
        F.when(command, "no_result").otherwise("error").alias("status"),
        F.when(command, "command").otherwise("PARSE_SYNTAX_ERROR").alias("error_class"),
        F.array().cast("array<string>").alias("columns"),
        F.lit(None).cast("string").alias("result_rid"),
        F.when(~command, True).alias("syntax_error"),
        F.when(~command, said).alias("error_text"),
    )


def _same_plan(a: DataFrame, b: DataFrame) -> bool:
    try:
        return a.columns == b.columns and a.semanticHash() == b.semanticHash() and a.sameSemantics(b)
    except Exception:
        return False


def _chunks(rows: Iterator, size: int) -> Iterator[list]:
    chunk: list = []
    for row in rows:
        chunk.append(row)
        if len(chunk) >= size:
            yield chunk
            chunk = []
    if chunk:
        yield chunk


def run_statements(
    spark: SparkSession,
    statements: DataFrame,
    store: ResultStore,
    concurrency: int = 4,
    batch_size: int = 64,
    timeout_seconds: float | None = None,
    stop_after: int | None = None,
) -> DataFrame:
    """Evaluate every distinct `statement` not yet finished in `store`; return all outcomes.

    `statements` needs a `statement` column of normalised texts.  `stop_after`
    stops the run after that many statements, as an interruption would.  Statements
    may take any time unless ``timeout_seconds`` is given; one that takes longer then
    ends the run with StatementTimeout.
    """
    todo = statements.select("statement").distinct().select(
        statement_id(F.col("statement")).alias("rid"),
        "statement",
        leading_command(F.col("statement")).alias("command"),
        stray_first_word(F.col("statement")).alias("stray"),
    )
    todo_path = f"{store.root}/todo/{uuid.uuid4().hex}"
    todo.join(store.outcomes().select("rid"), "rid", "left_anti").write.parquet(todo_path)
    todo = spark.read.parquet(todo_path)
    outcomes_by_first_word(todo).write.parquet(f"{store.outcomes_path}/batch={uuid.uuid4().hex}")
    todo = todo.where("command is null and stray is null")
    runner = StatementRunner(spark, store, timeout_seconds)
    done = 0
    with ThreadPoolExecutor(max_workers=max(1, concurrency)) as pool:
        for chunk in _chunks(todo.toLocalIterator(), batch_size):
            if stop_after is not None and done + len(chunk) > stop_after:
                chunk = chunk[: max(0, stop_after - done)]
            store.write_outcomes(runner.run_chunk(chunk, pool))
            done += len(chunk)
            if stop_after is not None and done >= stop_after:
                raise StatementRunStopped(f"stopped after {done} statements")
    return store.outcomes()


def _part_and_place(rows: DataFrame) -> DataFrame:
    """`mid` taken apart: the partition index in its high bits and the row number there in its low 33 bits."""
    return rows.select("rid", F.shiftright("mid", 33).alias("pid"), F.col("mid").bitwiseAND(F.lit(_LOW_BITS)).alias("local"), "cells")


def _rows_before(counts: DataFrame) -> DataFrame:
    """Adds `offset`: how many rows of a result lie in partitions before this one."""
    before = Window.partitionBy("rid").orderBy("pid").rowsBetween(Window.unboundedPreceding, -1)
    return counts.withColumn("offset", F.coalesce(F.sum("n").over(before), F.lit(0)))


def ordered_rows(store: ResultStore, rids: list[str] | None = None) -> DataFrame:
    """Stored rows (of the results ``rids``, or of all) with their 1-based position in the result: rid, ordinal, cells.

    Counting rows per (rid, partition) gives a small table whose running sums are
    the offsets of each partition, so positions come without funnelling a result
    through one task.  That table is written first: Spark then knows how small it
    is and joins it without shuffling the rows.
    """
    rows = _part_and_place(store.rows(rids))
    path = f"{store.root}/offsets/{uuid.uuid4().hex}"
    counts = rows.groupBy("rid", "pid").agg(F.count(F.lit(1)).alias("n"))
    _rows_before(counts).select("rid", "pid", "offset").write.parquet(path)
    return rows.join(store.spark.read.parquet(path), ["rid", "pid"]).select(
        "rid", (F.col("offset") + F.col("local") + 1).alias("ordinal"), "cells"
    )


def exact_sum(number) -> "F.Column":
    """The sum of longs as a decimal, which does not overflow; it adds their halves as longs, much faster than decimals."""
    high = F.sum(F.shiftright(number, 32)).cast("decimal(19,0)")
    low = F.sum(number.bitwiseAND(F.lit((1 << 32) - 1))).cast("decimal(19,0)")
    return (high * F.lit(1 << 32).cast("decimal(10,0)") + low).cast("decimal(38,0)")


def result_summaries(store: ResultStore) -> DataFrame:
    """Per stored result: row count and two order-blind / order-aware fingerprints.

    A fingerprint is a sum of row hashes (of the JSON form of the cells, which
    keeps NULLs apart from text) as an exact decimal, so it does not depend on
    partitioning; the order-aware one multiplies each hash by the row's position.
    Both come from sums per partition, so the rows are read once and never
    shuffled.  Fingerprints only pick candidate pairs; equality is then
    confirmed exactly.
    """
    row_hash = F.xxhash64(F.to_json("cells"))
    rows = _part_and_place(store.rows()).select("rid", "pid", "local", row_hash.alias("hash"))
    # 29 bits times a row number below 2^33 fit into a long.
    rows = rows.withColumn("short", F.col("hash").bitwiseAND(F.lit((1 << 29) - 1)))
    parts = rows.groupBy("rid", "pid").agg(
        F.count(F.lit(1)).alias("n"),
        exact_sum(F.col("hash")).alias("fp"),
        F.sum("short").cast("decimal(19,0)").alias("short"),
        exact_sum(F.col("short") * (F.col("local") + 1)).alias("placed"),
    )
    placed = F.col("placed") + F.col("short") * F.col("offset").cast("decimal(18,0)")
    return _rows_before(parts).groupBy("rid").agg(
        F.sum("n").alias("row_count"), F.sum("fp").alias("fp"), F.sum(placed).cast("decimal(38,0)").alias("fp_ordered")
    )


def statement_results(store: ResultStore) -> DataFrame:
    """Outcomes with row counts and fingerprints: one row per finished statement."""
    summaries = result_summaries(store).withColumnRenamed("rid", "result_rid")
    return (
        store.outcomes()
        .join(summaries, "result_rid", "left")
        .select(
            "rid",
            "statement",
            "status",
            "error_class",
            "columns",
            "result_rid",
            F.when(F.col("status") == "ok", F.coalesce("row_count", F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias(
                "row_count"
            ),
            F.when(F.col("status") == "ok", F.coalesce("fp", F.lit(0).cast("decimal(38,0)"))).alias("fp"),
            F.when(F.col("status") == "ok", F.coalesce("fp_ordered", F.lit(0).cast("decimal(38,0)"))).alias("fp_ordered"),
            "syntax_error",
            "error_text",
        )
    )


def snapshot_results(store: ResultStore) -> DataFrame:
    """statement_results written to a new folder of the store and read back.

    The store's folders grow between runs, so a cached DataFrame over them
    would be matched by Spark's cache manager to later reads of the same paths
    and serve stale rows.  A snapshot under a unique path is a fixed table:
    it can be reused freely and also cuts the lineage of the comparison plans.
    """
    path = f"{store.root}/snapshots/{uuid.uuid4().hex}"
    statement_results(store).write.mode("overwrite").parquet(path)
    return store.spark.read.parquet(path)
