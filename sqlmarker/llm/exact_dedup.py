"""Exact duplicates by naming blocks of text.

Every text is cut into blocks of a fixed size.  Distinct blocks are sorted and
numbered, which gives each block an integer name.  Then pairs of adjacent names
are named in the same way, until one name is left of each text.  Two texts have
the same name after the same number of steps exactly if they are equal: names are
given to contents, not to digests, so nothing can collide.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sqlmarker.llm.common import free_name, written

BLOCK_CHARS = 16_384
KEY = ["doc_id", "text_sha256"]


def with_names(parts: DataFrame, content: list[str]) -> DataFrame:
    """Replace the ``content`` columns by one integer name per distinct content.

    Distinct contents are sorted within the partitions that the shuffle made and
    numbered by partition and place.  The numbers are written before their use, so
    a task that runs again cannot give other ones.
    """
    names = parts.select(*content).distinct().sortWithinPartitions(*content)
    names = written(names.withColumn("name", F.monotonically_increasing_id()), "names")
    return parts.join(names, content).drop(*content)


def text_names(docs: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """doc_id, text_sha256, steps, name: equal (steps, name) means equal texts."""
    text = F.coalesce("text", F.lit(""))
    blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{block_chars}}}"), F.lit(0))
    blocks = F.when(text == "", F.array(F.lit(""))).otherwise(blocks)
    parts = docs.select("doc_id", F.sha2(text.cast("binary"), 256).alias("text_sha256"), blocks.alias("blocks"))
    parts = parts.select(*KEY, F.size("blocks").alias("left"), F.posexplode("blocks").alias("place", "block"))
    named = written(with_names(parts, ["block"]), "level")
    steps, done = 0, []
    while True:
        done.append(named.where("left = 1").select(*KEY, F.lit(steps).alias("steps"), "name"))
        rest = named.where("left > 1")
        if rest.isEmpty():
            break
        at = lambda side: F.coalesce(F.max(F.when(F.col("place") % 2 == side, F.col("name"))), F.lit(-1))
        pairs = rest.groupBy(*KEY, "left", F.floor(F.col("place") / 2).alias("pair")).agg(
            at(0).alias("first"), at(1).alias("second")
        )
        pairs = pairs.select(*KEY, F.ceil(F.col("left") / 2).alias("left"), F.col("pair").alias("place"), "first", "second")
        named = written(with_names(pairs, ["first", "second"]), "level")
        steps += 1
    names = done[0]
    for more in done[1:]:
        names = names.unionByName(more)
    return names.distinct()


def find_copies(docs: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Group equal texts and keep the row with the largest doc_id of each group.

    Returns doc_id, keep_id, group_size, kept, text_sha256, one row per document.
    Texts are compared as they are; a null text counts as empty, and all empty
    texts are equal.  Rows that repeat both doc_id and text are one document and
    are returned and counted once.  A null doc_id is kept only in a group without
    other ids.  An empty table gives no rows.  Other columns of ``docs`` are ignored.
    """
    names = written(text_names(docs, block_chars), "identities")
    groups = names.groupBy("steps", "name").agg(
        F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")
    )
    # Written before the join, so that Spark can split the copies of one text among tasks.
    groups = written(groups, "copies")
    return names.join(groups, ["steps", "name"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def without_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, one of each group of equal texts, with all their columns."""
    sha = free_name(docs, "sha")
    kept = find_copies(docs).where("kept").select(F.col("doc_id").alias("kept_id"), F.col("text_sha256").alias("kept_sha"))
    keyed = docs.withColumn(sha, F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256))
    same = keyed["doc_id"].eqNullSafe(kept["kept_id"]) & (keyed[sha] == kept["kept_sha"])
    return keyed.join(kept, same, "left_semi").dropDuplicates(["doc_id", sha]).drop(sha)
