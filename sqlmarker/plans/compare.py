"""Comparing stored results with answer keys, for many pairs at once.

Pairs are (answer rid, key rid).  A pair can only be equal when labels, row
counts and fingerprints agree, so those cheap per-result values pick the
candidates; equality of candidates is then confirmed exactly by counting each
row up for the answer and down for the key.  Only the stored results of
candidates are read, and a result that is shared by answer and key needs no
reading at all.  The key's rows are joined once per candidate answer, which is
never more rows than those answers hold themselves, so the cost follows the
size of the results, and no rows reach the driver.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sqlmarker.plans.execution import ResultStore, ordered_rows


def equal_pairs(pairs: DataFrame, rows: DataFrame, by_position: bool) -> DataFrame:
    """The (a, k) pairs whose stored rows are equal as multisets (or position by position).

    `rows` has rid, ordinal, cells.  Rows are keyed by the JSON form of their
    cells, which tells NULL from the text 'null'; with `by_position` the key
    includes the ordinal as well.
    """
    pairs = pairs.select("a", "k").distinct()
    side = lambda name, sign: F.struct(F.col(name).alias("rid"), F.lit(sign).alias("sign"))
    sides = pairs.select("a", "k", F.inline(F.array(side("a", 1), side("k", -1))))
    row = [F.to_json("cells").alias("row_key")] + (["ordinal"] if by_position else [])
    # Rows of equal results cancel out, so both sides are read and shuffled together, once.
    left_over = rows.join(sides, "rid").groupBy("a", "k", *row).agg(F.sum("sign").alias("n"))
    differ = left_over.where("n != 0").select("a", "k").distinct()
    return pairs.join(differ, ["a", "k"], "left_anti")


def rows_of_pairs(pairs: DataFrame, store: ResultStore) -> DataFrame:
    """The stored rows of the results that ``pairs`` (a, k) names.

    Only result ids reach the driver, which has planned the statement of each before.
    """
    named = pairs.select(F.explode(F.array("a", "k")).alias("rid")).distinct()
    return ordered_rows(store, [row["rid"] for row in named.toLocalIterator()])


def compare_results(pairs: DataFrame, results: DataFrame, store: ResultStore) -> DataFrame:
    """For each (a, k, ordered) pair: same (as multisets) and same_ordered.

    `results` is execution.statement_results(store): labels, row counts and
    fingerprints per rid.  Labels must be equal in order and case.
    """
    ra = results.select(
        F.col("rid").alias("a"),
        F.col("status").alias("a_status"),
        F.col("columns").alias("a_columns"),
        F.col("row_count").alias("a_rows"),
        F.col("fp").alias("a_fp"),
        F.col("fp_ordered").alias("a_fpo"),
    )
    rk = results.select(
        F.col("rid").alias("k"),
        F.col("columns").alias("k_columns"),
        F.col("row_count").alias("k_rows"),
        F.col("fp").alias("k_fp"),
        F.col("fp_ordered").alias("k_fpo"),
    )
    joined = pairs.select("a", "k", "ordered").distinct().join(ra, "a").join(rk, "k")
    candidate = (
        (F.col("a_status") == "ok")
        & (F.col("a_columns") == F.col("k_columns"))
        & (F.col("a_rows") == F.col("k_rows"))
        & (F.col("a_fp") == F.col("k_fp"))
    )
    flagged = joined.withColumn("candidate", candidate).withColumn(
        "candidate_ordered", candidate & (F.col("a_fpo") == F.col("k_fpo"))
    )
    # Written once: what is to be read below depends on it.
    path = f"{store.root}/pairs/{uuid.uuid4().hex}"
    flagged.select("a", "k", "ordered", "candidate", "candidate_ordered").write.parquet(path)
    flagged = store.spark.read.parquet(path)
    apart = flagged.where("candidate AND a != k")
    rows = rows_of_pairs(apart, store)
    same = equal_pairs(apart, rows, by_position=False).withColumn("same", F.lit(True))
    same_o = equal_pairs(apart.where("candidate_ordered AND ordered"), rows, by_position=True).withColumn("same_ordered", F.lit(True))
    shared = F.col("candidate") & (F.col("a") == F.col("k"))
    return (
        flagged
        .join(same, ["a", "k"], "left")
        .join(same_o, ["a", "k"], "left")
        .select(
            "a",
            "k",
            "ordered",
            F.coalesce("same", shared, F.lit(False)).alias("same"),
            F.coalesce("same_ordered", shared & F.col("ordered"), F.lit(False)).alias("same_ordered"),
        )
    )
