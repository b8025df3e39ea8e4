"""Ready-to-run jobs: each takes a Spark session and a data folder and returns a DataFrame.

The data folder holds one Parquet dataset per table (customers.parquet,
order_details.parquet, submissions.parquet, ...).  Jobs that keep state (the
grading result store, merged tables) write below the folder named by the
session's `spark.checkpoint.dir`.
"""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sqlmarker.functions.cells import cells_column
from sqlmarker.functions.sql_dialect import prepare_query
from sqlmarker.operators import hierarchy, practice, quality, relational, reporting, similarity
from sqlmarker.operators import sales_mart as sales
from sqlmarker.plans import feedback, grading, grading_reports, keys, upload_table
from sqlmarker.plans import submissions as subs
from sqlmarker.plans.execution import ResultStore, run_statements, statement_results
from sqlmarker.session import apply_defaults, checkpoint_root, fresh_work_path, work_path
from sqlmarker.sources.tables import ORDER_TABLES, order_tables, read_table, register_order_views, tables_fingerprint
from sqlmarker.streaming import submissions as streams

# The assignment graded by the single-assignment jobs when none is given.
DEFAULT_ASSIGNMENT = 1


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def _data_key(data_dir: str) -> str:
    """A short stable name for a data folder, used to keep state of different folders apart."""
    return hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:16]


# ---------------------------------------------------------------- model queries

def all_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return relational.all_customers(_t(spark, data_dir, "customers"))


def supplier_contact_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return relational.supplier_contact_titles(_t(spark, data_dir, "suppliers"))


def customers_in_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return relational.customers_in_city(_t(spark, data_dir, "customers"), relational.FIRST_CITY)


def customers_in_second_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return relational.customers_in_city(_t(spark, data_dir, "customers"), relational.SECOND_CITY)


def orders_by_freight(spark: SparkSession, data_dir: str) -> DataFrame:
    return relational.orders_by_freight(_t(spark, data_dir, "order_headers"))


def sales_contacts_by_company(spark: SparkSession, data_dir: str) -> DataFrame:
    return relational.sales_contacts_by_company(_t(spark, data_dir, "customers"))


def customers_with_fax(spark: SparkSession, data_dir: str) -> DataFrame:
    return relational.customers_with_fax(_t(spark, data_dir, "customers"))


def customers_in_country_with_fax(spark: SparkSession, data_dir: str) -> DataFrame:
    return relational.customers_in_country_with_fax(_t(spark, data_dir, "customers"))


def customers_in_countries_outside_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    return relational.customers_in_countries_outside_cities(_t(spark, data_dir, "customers"))


def orders_to_countries_with_employee(spark: SparkSession, data_dir: str) -> DataFrame:
    return relational.orders_to_countries_with_employee(
        _t(spark, data_dir, "employees"), _t(spark, data_dir, "order_headers"), _t(spark, data_dir, "shippers")
    )


def contacts_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return relational.contacts_per_country(_t(spark, data_dir, "customers"))


def stocked_products_in_price_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return relational.stocked_products_in_price_band(_t(spark, data_dir, "products"))


def managers_per_title(spark: SparkSession, data_dir: str) -> DataFrame:
    return relational.managers_per_title(_t(spark, data_dir, "customers"))


def non_sales_managers_per_title(spark: SparkSession, data_dir: str) -> DataFrame:
    return relational.non_sales_managers_per_title(_t(spark, data_dir, "customers"))


def order_discount_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return relational.order_discount_product(_t(spark, data_dir, "order_details"), _t(spark, data_dir, "order_headers"))


def order_totals_with_rep(spark: SparkSession, data_dir: str) -> DataFrame:
    return relational.order_totals_with_rep(
        _t(spark, data_dir, "order_details"),
        _t(spark, data_dir, "order_headers"),
        _t(spark, data_dir, "customers"),
        _t(spark, data_dir, "employees"),
    )


def orders_of_known_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return relational.orders_of_known_customers(_t(spark, data_dir, "order_headers"), _t(spark, data_dir, "customers"))


def order_lines_with_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return relational.order_lines_with_orders(_t(spark, data_dir, "order_details"), _t(spark, data_dir, "order_headers"))


def line_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return relational.line_amounts(_t(spark, data_dir, "order_details"))


# ---------------------------------------------------------------- data quality

def distinct_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.distinct_order_lines(_t(spark, data_dir, "order_details"))


def dedupe_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.dedupe_customers(_t(spark, data_dir, "customers"))


def validate_order_tables(spark: SparkSession, data_dir: str, fail_on: tuple[str, ...] = ()) -> DataFrame:
    """Write the report of all checks and return it; bad rows raise for checks in ``fail_on`` and warn for others."""
    report = quality.validate_order_tables(
        *[_t(spark, data_dir, n) for n in ("customers", "shippers", "products", "order_headers", "order_details")]
    )
    path = fresh_work_path(spark, "validation")
    report.coalesce(1).write.parquet(path)
    report = spark.read.parquet(path)
    quality.enforce_checks(report, fail_on)
    return report


def quarantine_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    tagged = quality.quarantine_order_lines(
        _t(spark, data_dir, "order_details"), _t(spark, data_dir, "order_headers"), _t(spark, data_dir, "products")
    )
    root = work_path(spark, "quarantine", _data_key(data_dir))
    quality.write_quarantine(tagged, f"{root}/clean", f"{root}/quarantined")
    clean = spark.read.parquet(f"{root}/clean").withColumn("reason", F.lit(None).cast("string"))
    return clean.unionByName(spark.read.parquet(f"{root}/quarantined"))


def upsert_order_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    target = fresh_work_path(spark, "order_table")
    headers = _t(spark, data_dir, "order_headers")
    quality.merge_order_headers(spark, headers, target)
    # Merging the same rows again must leave the table as it is.
    return quality.merge_order_headers(spark, headers, target)


def practice_database(spark: SparkSession, data_dir: str, share: float = 0.1, seed: int = 0) -> DataFrame:
    """Write a small copy of the order database; returns the rows kept per table and id."""
    folder = fresh_work_path(spark, "practice")
    return practice.rows_by_id(practice.write_practice_database(spark, order_tables(spark, data_dir), folder, share, seed))


def sales_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean, joined table of sales for reports and return it."""
    path = fresh_work_path(spark, "sales")
    name = f"sales_{path.rsplit('/', 1)[1]}"
    tables = order_tables(spark, data_dir)
    buckets = quality.line_partitions(tables["order_details"])
    return sales.write_sales_mart(spark, sales.sales_mart(tables), name, path, buckets)


# ---------------------------------------------------------------- reports

def revenue_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return reporting.revenue_by_product(_t(spark, data_dir, "order_details"), _t(spark, data_dir, "products"))


def revenue_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    return reporting.revenue_by_customer(_t(spark, data_dir, "order_details"), _t(spark, data_dir, "order_headers"))


def monthly_sales_by_employee(spark: SparkSession, data_dir: str) -> DataFrame:
    return reporting.monthly_sales_by_employee(
        _t(spark, data_dir, "order_details"), _t(spark, data_dir, "order_headers"), _t(spark, data_dir, "employees")
    )


def shipper_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return reporting.shipper_performance(_t(spark, data_dir, "order_headers"), _t(spark, data_dir, "shippers"))


def products_to_reorder(spark: SparkSession, data_dir: str) -> DataFrame:
    return reporting.products_to_reorder(_t(spark, data_dir, "products"), _t(spark, data_dir, "suppliers"))


def top_orders_by_total(spark: SparkSession, data_dir: str) -> DataFrame:
    return reporting.top_orders_by_total(_t(spark, data_dir, "order_details"), _t(spark, data_dir, "order_headers"))


def approx_order_total_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return reporting.approx_order_total_quantiles(
        _t(spark, data_dir, "order_details"), _t(spark, data_dir, "order_headers")
    )


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return reporting.approx_top_products(_t(spark, data_dir, "order_details"))


def employee_reporting_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    checkpoint_root(spark)  # the walk cuts lineage with reliable checkpoints
    return hierarchy.employee_reporting_depth(_t(spark, data_dir, "employees"))


def employee_team_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    checkpoint_root(spark)  # the walk cuts lineage with reliable checkpoints
    return hierarchy.employee_team_sizes(_t(spark, data_dir, "employees"), _t(spark, data_dir, "order_headers"))


# ---------------------------------------------------------------- submissions

def decode_submission_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return subs.decode_submission_files(_t(spark, data_dir, "submissions"))


def normalize_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    return subs.normalize_whitespace(_t(spark, data_dir, "submissions"))


def student_from_filename(spark: SparkSession, data_dir: str) -> DataFrame:
    return subs.student_from_filename(_t(spark, data_dir, "submissions"))


def split_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    statements = subs.split_statements(_t(spark, data_dir, "submissions"))
    path = work_path(spark, "statements", _data_key(data_dir))
    statements.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def strip_hash_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    return subs.strip_hash_prefix(subs.split_statements(_t(spark, data_dir, "submissions")))


def answer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return subs.answer_counts(_t(spark, data_dir, "submissions"), _t(spark, data_dir, "questions"))


def pair_with_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return subs.pair_with_key(subs.split_statements(_t(spark, data_dir, "submissions")), _t(spark, data_dir, "questions"))


def select_answer_set(spark: SparkSession, data_dir: str) -> DataFrame:
    return subs.select_answer_set(_t(spark, data_dir, "submissions"), _t(spark, data_dir, "questions"))


def late_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    return subs.late_submissions(_t(spark, data_dir, "submissions"), _t(spark, data_dir, "assignments"))


def ingest_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    ingested = subs.ingest_submissions(
        _t(spark, data_dir, "submissions"), _t(spark, data_dir, "assignments"), _t(spark, data_dir, "questions")
    )
    root = work_path(spark, "ingest", _data_key(data_dir))
    subs.write_ingested(ingested, f"{root}/submissions", f"{root}/undecodable")
    return spark.read.parquet(f"{root}/submissions")


def latest_submissions(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Take the uploads into the maintained table at ``folder`` (a new one if none is given) and return it."""
    folder = folder or fresh_work_path(spark, "latest")
    upload_table.upsert_uploads(spark, _t(spark, data_dir, "submissions"), folder)
    return upload_table.read_latest(spark, folder)


def question_answer_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per question, how long students keep reworking their answer after their first upload.

    The answer history is written once below the checkpoint root, so the three
    passes over it read narrow rows instead of decoding every file again.
    """
    path = fresh_work_path(spark, "answer-history")
    subs.answer_history(_t(spark, data_dir, "submissions")).write.mode("overwrite").parquet(path)
    return subs.question_answer_times(spark.read.parquet(path))


def identical_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    return subs.identical_submissions(_t(spark, data_dir, "submissions"))


def command_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    return subs.command_answers(subs.split_statements(_t(spark, data_dir, "submissions")))


def approx_distinct_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    return subs.approx_distinct_answers(subs.split_statements(_t(spark, data_dir, "submissions")))


# ---------------------------------------------------------------- grading

def _grading_detail(
    spark: SparkSession, data_dir: str, assignment: int | None, store_root: str | None = None, **kw
) -> DataFrame:
    apply_defaults(spark)
    register_order_views(spark, data_dir)
    store = ResultStore(spark, store_root or fresh_work_path(spark, "results"))
    return grading.grade(
        spark, _t(spark, data_dir, "submissions"), _t(spark, data_dir, "questions"), store, assignment, **kw
    )


def grade_cohort(spark: SparkSession, data_dir: str, assignment: int = DEFAULT_ASSIGNMENT) -> DataFrame:
    detail = _grading_detail(spark, data_dir, assignment)
    return grading.write_verdicts(detail, fresh_work_path(spark, "verdicts"))


def shared_store(spark: SparkSession, data_dir: str) -> ResultStore:
    """The store of all statement results over the present order tables; what it holds is not run again."""
    apply_defaults(spark)
    register_order_views(spark, data_dir)
    return ResultStore(spark, work_path(spark, "shared_results", tables_fingerprint(spark, data_dir, ORDER_TABLES)))


def grade_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grading detail of every assignment.

    It is graded once and stored; the reports below, and later runs, read the stored table
    until any file of the order, question or submission tables changes.
    """
    key = tables_fingerprint(spark, data_dir, (*ORDER_TABLES, "questions", "submissions"))
    finished = work_path(spark, "graded", key)
    try:
        return spark.read.parquet(spark.read.parquet(finished).first()["path"])
    except AnalysisException:  # not graded yet
        pass
    store = shared_store(spark, data_dir)
    detail = grading.grade(spark, _t(spark, data_dir, "submissions"), _t(spark, data_dir, "questions"), store)
    path = fresh_work_path(spark, "graded_detail")
    detail.write.parquet(path)
    # Named only when complete, so that a run cut off before leaves nothing to be read.
    spark.createDataFrame([(path,)], "path string").coalesce(1).write.mode("overwrite").parquet(finished)
    return spark.read.parquet(path)


def grade_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    return grade_all(spark, data_dir).select("submission_id", "question", "verdict", "reason")


def resume_grading(
    spark: SparkSession, data_dir: str, assignment: int = DEFAULT_ASSIGNMENT, stop_after: int | None = None
) -> DataFrame:
    """grade_cohort whose statement results persist, so a restart skips finished answers."""
    key = tables_fingerprint(spark, data_dir, (*ORDER_TABLES, "questions", "submissions"))
    root = work_path(spark, "resume", key, f"assignment={assignment}")
    detail = _grading_detail(spark, data_dir, assignment, store_root=f"{root}/store", stop_after=stop_after)
    return grading.write_verdicts(detail, f"{root}/verdicts")


def _detail(spark: SparkSession, data_dir: str) -> DataFrame:
    return grade_all(spark, data_dir)


def run_statements_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each distinct answer text of all uploads once; one row per text."""
    store = shared_store(spark, data_dir)
    answers = grading.cut_files(_t(spark, data_dir, "submissions")).where(F.col("utf8")).select("statement").distinct()
    run_statements(spark, answers, store)
    return grading_reports.statement_table(statement_results(store).join(answers, "statement", "left_semi"))


def classify_query_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return grading_reports.classify_query_outcomes(_detail(spark, data_dir))


def compare_exact_unordered(spark: SparkSession, data_dir: str) -> DataFrame:
    return grading_reports.compare_exact_unordered(_detail(spark, data_dir))


def compare_exact_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    return grading_reports.compare_exact_ordered(_detail(spark, data_dir))


def missing_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return grading_reports.missing_columns(_detail(spark, data_dir))


def row_count_match(spark: SparkSession, data_dir: str) -> DataFrame:
    return grading_reports.row_count_match(_detail(spark, data_dir))


def mismatch_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    return grading_reports.mismatch_diagnostics(_detail(spark, data_dir))


def grade_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return grading_reports.grade_summary(
        _detail(spark, data_dir), _t(spark, data_dir, "submissions"), _t(spark, data_dir, "questions")
    )


def question_difficulty(spark: SparkSession, data_dir: str) -> DataFrame:
    return grading_reports.question_difficulty(
        _detail(spark, data_dir), _t(spark, data_dir, "submissions"), _t(spark, data_dir, "questions")
    )


def late_penalty_grades(spark: SparkSession, data_dir: str, points_per_day: float = 10.0) -> DataFrame:
    """Scores of the latest uploads of every assignment, less points_per_day per started day late."""
    submissions = _t(spark, data_dir, "submissions")
    questions = _t(spark, data_dir, "questions")
    summary = grading_reports.grade_summary(_detail(spark, data_dir), submissions, questions)
    return grading_reports.late_penalty_grades(
        summary, subs.latest_submissions(submissions), _t(spark, data_dir, "assignments"), questions, points_per_day
    )


def common_wrong_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    return grading_reports.common_wrong_answers(_detail(spark, data_dir))


def student_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why each answer passed or failed, with a readable report per file below the work folder."""
    told = feedback.student_feedback(_detail(spark, data_dir))
    feedback.write_reports(told, fresh_work_path(spark, "student_reports"))
    return told


def wrong_result_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wrong results that students share, however their queries are written."""
    return feedback.wrong_result_groups(_detail(spark, data_dir), shared_store(spark, data_dir))


def _model_store(spark: SparkSession, data_dir: str) -> ResultStore:
    apply_defaults(spark)
    register_order_views(spark, data_dir)
    return ResultStore(spark, fresh_work_path(spark, "keys_store"))


def build_answer_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    store = _model_store(spark, data_dir)
    return keys.build_answer_keys(spark, _t(spark, data_dir, "questions"), store, fresh_work_path(spark, "answer_keys"))


def casefold_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased result labels of every model query (analysis only; nothing is executed)."""
    apply_defaults(spark)
    register_order_views(spark, data_dir)
    qs = subs.model_questions(_t(spark, data_dir, "questions")).select("assignment", "question", "sql")
    rows = []
    for q in qs.collect():
        labels = spark.sql(prepare_query(q["sql"])).columns
        rows.append((q["assignment"], q["question"], [x.lower() for x in labels]))
    return spark.createDataFrame(rows, "assignment int, question int, labels array<string>")


def sink_answer_key_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the keys as CSV files and list what was written, one row per key file."""
    store = _model_store(spark, data_dir)
    root = fresh_work_path(spark, "answer_key_csv")
    keys.sink_answer_key_csv(spark, _t(spark, data_dir, "questions"), store, root)
    found = keys.list_key_files(spark, root)
    return spark.createDataFrame(found, "assignment int, question int, path string")


def source_answer_key_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    store = _model_store(spark, data_dir)
    root = fresh_work_path(spark, "answer_key_csv")
    keys.sink_answer_key_csv(spark, _t(spark, data_dir, "questions"), store, root)
    return keys.source_answer_key_csv(spark, root)


def stringify_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    heads = _t(spark, data_dir, "order_headers")
    positional = heads.toDF(*[f"_c{i}" for i in range(len(heads.columns))])
    return positional.select(F.col("_c0").alias("order_id"), cells_column(positional).alias("cells"))


def similar_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    submissions = _t(spark, data_dir, "submissions")
    latest = subs.latest_submissions(submissions).select("submission_id")
    answers = subs.split_statements(submissions).join(latest, "submission_id", "left_semi")
    files = answers.groupBy("submission_id", "assignment", "student").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("question", "answer"))), lambda x: x["answer"]), " ").alias("text")
    )
    pairs = similarity.similar_pairs(
        files.select(F.col("submission_id").alias("id"), F.col("assignment").alias("grp"), F.col("student").alias("owner"), "text")
    )
    return pairs.select("id_a", "id_b", F.col("grp").cast("int").alias("assignment"), "similarity")


def _stream_paths(spark: SparkSession, name: str) -> tuple[str, str]:
    root = fresh_work_path(spark, "streams", name)
    return f"{root}/out", f"{root}/checkpoint"


def stream_submission_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    schema = _t(spark, data_dir, "submissions").schema
    out, ckpt = _stream_paths(spark, "counts")
    return streams.run_submission_counts(
        spark, streams.table_files(data_dir, "submissions"), schema, _t(spark, data_dir, "assignments"), out, ckpt
    )


def stream_latest_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    schema = _t(spark, data_dir, "submissions").schema
    out, ckpt = _stream_paths(spark, "latest")
    return streams.run_latest_submissions(spark, streams.table_files(data_dir, "submissions"), schema, out, ckpt)


def stream_grade_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    apply_defaults(spark)
    register_order_views(spark, data_dir)
    schema = _t(spark, data_dir, "submissions").schema
    out, ckpt = _stream_paths(spark, "grade")
    return streams.run_grade_submissions(
        spark, streams.table_files(data_dir, "submissions"), schema, _t(spark, data_dir, "questions"), data_dir, out, ckpt
    )
