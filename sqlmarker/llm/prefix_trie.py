"""The trie of conversation prefixes: which conversations begin with the same turns.

Each distinct sequence of first turns is a node.  Turns get short ids from their contents,
and a conversation becomes a row of WIDTH columns with the ids of its turns in their places;
a longer one goes on in further rows, each keyed by the node at which the row before ended.
One ROLLUP over the columns then aggregates the conversations of all prefixes together, and
grouping_id tells how many turns each of them has.

The smallest conversation of a node also stands for the node below, if it goes on; so each
conversation stands for one piece of a path.  What is summed over a subtree is summed over
these pieces by a second ROLLUP, of one row for each conversation that stands for any node.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sqlmarker.llm.common import bound_batches, in_one_task, written

WIDTH = 8
ID_BYTES = 16
ROOT = bytes(ID_BYTES)
ROWS_AT_ONCE = 2000
IDS_PER_CHUNK = 10_000

# A group with ids up to its last column is a prefix; shorter conversations also fall into
# groups of longer ones, whose last id is missing.  Only the first rows hold the root.
ROLLED_UP = """
SELECT
  {key} AS node,
  CASE length {parents} END AS parent,
  first + length AS depth,
  get(array({turns}), length - 1).bytes AS bytes,
  {names}
FROM (
  SELECT first, start, {turns}, {width} - bit_count(grouping_id()) AS length, {aggregates}
  FROM {{rows}}
  GROUP BY first, start, ROLLUP ({turns})
)
WHERE length = 0 AND first = 0 OR get(array({turns}), length - 1) IS NOT NULL
"""


def key_of(turns: list[str]) -> str:
    """SQL for the key of the node at the end of a row: its start, or a digest of it and the turns."""
    ids = ", ".join(["start", *[f"coalesce({turn}.id, X'')" for turn in turns]])
    return f"CASE WHEN {turns[0]} IS NULL THEN start ELSE substring(unhex(sha2(concat({ids}), 256)), 1, {ID_BYTES}) END"


def node_key(start: bytes, ids: list[bytes]) -> bytes:
    """The key of the node that ``ids`` lead to from ``start``."""
    return hashlib.sha256(start + b"".join(ids)).digest()[:ID_BYTES] if ids else start


def turn_rows(turns: DataFrame, width: int) -> DataFrame:
    """One row per conversation and ``width`` turns: conv_id, first, start, t1, t2, ..., last.

    ``first`` is the number of turns before the row and ``start`` the key of the node that
    they lead to.  Conversations are read turn by turn from sorted partitions, so a task
    holds one row of a conversation, however long that is.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in zip(batch["conv_id"], batch["id"], batch["bytes"], strict=True))
        found = []
        for conv_id, own in groupby(rows, key=lambda row: row[0]):
            first, start, held = 0, ROOT, []
            for _, turn_id, size in own:
                if turn_id is None:
                    continue
                if len(held) == width:
                    found.append((conv_id, first, start, held, False))
                    first, start, held = first + width, node_key(start, [one["id"] for one in held]), []
                held.append({"id": turn_id, "bytes": int(size)})
            found.append((conv_id, first, start, held, True))
            if len(found) >= ROWS_AT_ONCE:
                yield pd.DataFrame(found, columns=["conv_id", "first", "start", "turns", "last"])
                found = []
        if found:
            yield pd.DataFrame(found, columns=["conv_id", "first", "start", "turns", "last"])

    schema = "conv_id long, first long, start binary, turns array<struct<id: binary, bytes: long>>, last boolean"
    turns = in_one_task(turns, "conv_id", "turn", "id")
    rows = turns.select("conv_id", "id", "bytes").mapInPandas(run, schema)
    return rows.select("conv_id", "first", "start", *[F.get("turns", F.lit(i)).alias(f"t{i + 1}") for i in range(width)], "last")


def rolled_up(rows: DataFrame, width: int, **aggregates: str) -> DataFrame:
    """Aggregates of the rows of every prefix, with its key, its parent's key, its depth and its last turn's bytes."""
    turns = [f"t{i + 1}" for i in range(width)]
    query = ROLLED_UP.format(
        width=width,
        turns=", ".join(turns),
        key=key_of(turns),
        parents=" ".join(f"WHEN {i + 1} THEN {key_of(turns[:i]) if i else 'start'}" for i in range(width)),
        names=", ".join(aggregates),
        aggregates=", ".join(f"{value} AS {name}" for name, value in aggregates.items()),
    )
    return rows.sparkSession.sql(query, rows=rows)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, width: int = WIDTH) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie of all conversations, and the node at which each conversation ends.

    Nodes: node (a key made from its turns), conv_id (the smallest conversation through it),
    depth, parent_conv_id (null for the root), n_convs, n_children, n_leaves (nodes without
    children at or below it) and saved_tokens: what a cache of shared prefixes saves, in
    bytes, at or below it; a text that n conversations share is read once in place of n times.
    Ends: conv_id, node.

    ``turns`` has conv_id (a whole number), turn, role and text.  Turns are ordered by turn,
    nulls first; those with the same number stand in an order made from their contents.
    A null role or text counts as empty, and repeated rows are turns of their own.  Rows without a conv_id are left out.  ``conversations``
    may add the conv_ids of conversations without turns, which end at the root.  Without
    any conversation both tables are empty.  Other columns are ignored.
    """
    bound_batches(turns.sparkSession)
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    content = F.concat(F.octet_length(role).cast("string"), F.lit(" "), role, text)
    turn_id = F.substring(F.unhex(F.sha2(content, 256)), 1, ID_BYTES)
    narrow = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), "turn", turn_id.alias("id"), F.octet_length(text).cast("long").alias("bytes")
    )
    if conversations is not None:
        alone = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")).distinct()
        narrow = narrow.unionByName(alone, allowMissingColumns=True)
    rows = written(turn_rows(narrow, width), "turn_rows")

    nodes = rolled_up(rows, width, conv_id="min(conv_id)", n_convs="count(*)")
    nodes = written(nodes, "prefixes")
    children = written(nodes.groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children")), "children")
    nodes = nodes.join(children, "node", "left").fillna(0, "n_children")
    upwards = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    saved = F.coalesce((F.col("n_convs") - 1) * F.col("bytes"), F.lit(0))
    nodes = nodes.withColumn("saved", saved).withColumn("above", F.coalesce(F.sum("saved").over(upwards), F.lit(0)))
    nodes = written(nodes, "nodes")

    # What each conversation stands for counts at all nodes that it goes through, except
    # for the part above the node itself, which only its own conversation has.
    pieces = nodes.groupBy("conv_id").agg(F.sum("saved").alias("saved"), F.count_if(F.col("n_children") == 0).alias("leaves"))
    below = rolled_up(rows.join(pieces, "conv_id"), width, n_leaves="sum(leaves)", saved_below="sum(saved)")
    below = below.select("node", "n_leaves", "saved_below")
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    found = nodes.join(below, "node").join(parents, "parent", "left").select(
        "node", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", (F.col("saved_below") - F.col("above")).alias("saved_tokens")
    )
    return found, rows.where("last").select("conv_id", F.expr(key_of([f"t{i + 1}" for i in range(width)])).alias("node"))


def end_digests(ends: DataFrame) -> DataFrame:
    """node and ends_sha256: the digest of the ids, in order and joined by commas, of the conversations that end there.

    Ids are joined in chunks first; a node's chunks are then read one after another from
    sorted partitions, so that no task holds all the conversations of a node.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        chunks = (row for batch in batches for row in zip(batch["node"], batch["ids"], strict=True))
        found = []
        for node, own in groupby(chunks, key=lambda row: row[0]):
            digest, comma = hashlib.sha256(), b""
            for _, ids in own:
                digest.update(comma + ids.encode())
                comma = b","
            found.append((node, digest.hexdigest()))
            if len(found) == ROWS_AT_ONCE:
                yield pd.DataFrame(found, columns=["node", "ends_sha256"])
                found = []
        if found:
            yield pd.DataFrame(found, columns=["node", "ends_sha256"])

    chunk = F.floor(F.col("conv_id") / IDS_PER_CHUNK).alias("chunk")
    ids = F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")
    chunks = in_one_task(ends.groupBy("node", chunk).agg(ids), "node", "chunk")
    return chunks.select("node", "ids").mapInPandas(run, "node binary, ends_sha256 string")


def trie_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of ``prefix_trie`` with the digest of the conversations that end at each."""
    nodes, ends = prefix_trie(turns, conversations)
    nothing = F.lit(hashlib.sha256(b"").hexdigest())
    found = nodes.join(end_digests(ends), "node", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", nothing))
    return found.drop("node")
