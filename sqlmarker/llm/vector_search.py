"""Approximate nearest neighbours by cross-polytope hashing.

Every table has its own pseudo-rotation: signs drawn at random and Hadamard transforms,
three times over.  A rotated vector lies in the bucket of the signed axis that is nearest
to it, of the first AXES axes.  A query looks into several buckets of each table, nearest
axes first, and what it finds there is ranked by exact inner products.

Vectors with many copies are searched once: equal vectors form a class, and a class stands
for its members with the smallest ids.  Buckets are dealt into blocks of bounded size, each
compared with blocks of queries, and only the best of each block leave a task.

The largest inner product is not always the smallest angle.  One more coordinate therefore
gives all searched vectors the same length before they are hashed; it is 0 for queries.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sqlmarker.llm.common import bound_batches, written

RESULTS = 20
# With these, over 0.95 of the 20 nearest of 500 to 50,000 vectors without clusters are found.
TABLES, AXES, PROBES = 3, 16, 14
BLOCK_ROWS = 20_000
QUERIES_AT_ONCE = 256
SEED = 7
# Products computed together and one by one may differ by this much.
ROUNDING = 1e-9


def hadamard(values: np.ndarray) -> np.ndarray:
    """The fast Hadamard transform of each row; rows have a power of two of places."""
    size, half = values.shape[1], 1
    while half < size:
        pairs = values.reshape(len(values), -1, 2, half)
        values = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(values), size)
        half *= 2
    return values / np.sqrt(size)


def nearest_axes(vectors: np.ndarray, table: int, axes: int, most: int) -> np.ndarray:
    """The ``most`` nearest signed axes of each vector after the rotation of ``table``, nearest first."""
    size = 1 << int(vectors.shape[1] - 1).bit_length()
    turned = np.zeros((len(vectors), size))
    turned[:, : vectors.shape[1]] = vectors
    signs = np.random.default_rng([SEED, table, size]).choice([-1.0, 1.0], (3, size))
    for own in signs:
        turned = hadamard(turned * own)
    turned = turned[:, :axes]
    return np.argsort(-np.concatenate([turned, -turned], axis=1), axis=1, kind="stable")[:, :most]


def usable(embeddings: DataFrame, vector: str, is_query: Column) -> DataFrame:
    """vec_id, is_query, packed (the vector as bytes), its key and squared length, for vectors that can be compared."""

    @F.pandas_udf("packed binary, key binary, length double")
    def checked(vectors: pd.Series) -> pd.DataFrame:
        rows = []
        for values in vectors:
            values = None if values is None else np.asarray(values, np.float64)
            if values is None or not np.isfinite(values).all() or not values.any():
                rows.append((None, None, None))
                continue
            packed = (values + 0.0).tobytes()  # turns -0.0 into 0.0
            rows.append((packed, hashlib.sha256(packed).digest()[:16], float(values @ values)))
        return pd.DataFrame(rows, columns=["packed", "key", "length"])

    found = embeddings.where("vec_id is not null").select("vec_id", is_query.alias("is_query"), checked(vector).alias("v"))
    return written(found.where("v.key is not null").select("vec_id", "is_query", "v.*"), "vectors")


def hashed(rows: DataFrame, longest: float | None, tables: int, axes: int, probes: int) -> DataFrame:
    """One row for each bucket of each table that a vector lies in or, as a query, looks into.

    ``longest`` is the largest squared length of the searched vectors, or None for queries.
    """
    names = rows.columns

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, own in batch.groupby(batch["packed"].map(len)):
                vectors = np.frombuffer(b"".join(own["packed"]), np.float64).reshape(len(own), -1)
                lengths = (vectors**2).sum(axis=1, keepdims=True)
                if longest is None:
                    vectors = np.concatenate([vectors / np.sqrt(lengths), np.zeros_like(lengths)], axis=1)
                else:
                    vectors = np.concatenate([vectors, np.sqrt(np.maximum(longest - lengths, 0))], axis=1)
                for table in range(tables):
                    buckets = nearest_axes(vectors, table, axes, probes)
                    found = own.loc[own.index.repeat(buckets.shape[1])].assign(size=size, table=table, bucket=buckets.ravel())
                    yield found[["size", "table", "bucket", *names]]

    fields = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in rows.schema.fields)
    return rows.mapInPandas(run, f"size int, table int, bucket int, {fields}")


CELL = ["size", "table", "bucket"]


def in_blocks(rows: DataFrame, others: DataFrame, own: str, other: str, key: str, block_rows: int) -> DataFrame:
    """Deal the rows of each bucket into blocks, and repeat them for each block of the other side."""
    blocks = lambda table, name: table.groupBy(*CELL).agg(F.ceil(F.count(F.lit(1)) / block_rows).alias(name))
    # One row for each bucket.
    counts = blocks(rows, "mine").join(blocks(others, "theirs"), CELL)
    dealt = rows.join(counts, CELL).withColumn(own, F.pmod(F.xxhash64(key), "mine")).withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.col("theirs") - 1)))
    return dealt.drop("mine", "theirs")


def best_of_blocks(vectors: DataFrame, queries: DataFrame, results: int, block_rows: int) -> DataFrame:
    """query, score and members of the best classes that each block has for each query in its bucket."""

    def compare(found: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        read = lambda packed: np.frombuffer(b"".join(packed), np.float64).reshape(len(packed), -1)
        if found.empty or asking.empty:
            return pd.DataFrame({"query": [], "score": [], "members": []})
        own, members, wanted, keys = read(found["packed"]), found["members"].to_numpy(), read(asking["packed"]), asking["query"].to_numpy()
        first = np.array([ids[0] for ids in members])
        best: list[tuple[int, np.ndarray, np.ndarray]] = []
        for start in range(0, len(wanted), QUERIES_AT_ONCE):
            products = wanted[start : start + QUERIES_AT_ONCE] @ own.T
            at_least = np.full(len(products), -np.inf)
            if len(own) > results:
                at_least = np.partition(products, -results, axis=1)[:, -results]
                at_least = at_least - ROUNDING * (1 + np.abs(at_least))
            for row, near in enumerate(products >= at_least[:, None]):
                near = np.flatnonzero(near)
                # Summed in the same order for every pair, so that equal vectors have equal scores.
                exact = (own[near] * wanted[start + row]).sum(axis=1)
                order = np.lexsort((first[near], -exact))[:results]
                best.append((start + row, exact[order], near[order]))
        rows, scores, places = zip(*best, strict=True)
        query = keys[np.repeat(rows, list(map(len, places)))]
        return pd.DataFrame({"query": query, "score": np.concatenate(scores), "members": members[np.concatenate(places)]})

    blocks = [*CELL, "a", "b"]
    searched = in_blocks(vectors, queries, "a", "b", "key", block_rows).groupBy(*blocks)
    asked = in_blocks(queries, vectors, "b", "a", "query", block_rows).groupBy(*blocks)
    return searched.cogroup(asked).applyInPandas(compare, f"query binary, score double, members {vectors.schema['members'].dataType.simpleString()}")


def nearest_neighbours(
    embeddings: DataFrame,
    is_query: Column,
    vector: str = "embedding",
    results: int = RESULTS,
    tables: int = TABLES,
    axes: int = AXES,
    probes: int = PROBES,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """The nearest other vectors found for every row that ``is_query``: query_id, rank (from 1), vec_id, score.

    Nearness is the inner product in double precision, which is returned as ``score``;
    equal ones are ranked by ascending vec_id.  A query has fewer than ``results`` rows only
    if the buckets that it looks into hold fewer vectors.  More tables or probes find more
    of the true neighbours and compare more vectors; ``2 * axes`` probes compare all.

    Vectors that are null or zero or hold a null, infinite or undefined number take no part,
    and neither do rows with a null vec_id.  Vectors of different sizes are never compared.
    An id with several vectors is as near as the nearest of them.
    An empty table gives no rows.  Other columns are ignored.
    """
    bound_batches(embeddings.sparkSession)
    vectors = usable(embeddings, vector, is_query)
    longest = vectors.agg(F.max("length")).first()[0] or 0.0
    # Of each class, one member more than wanted: one of them may be the query itself.
    place = F.dense_rank().over(Window.partitionBy("key").orderBy("vec_id"))
    firsts = vectors.select("key", "packed", "vec_id", place.alias("place")).where(F.col("place") <= results + 1)
    classes = firsts.groupBy("key").agg(F.sort_array(F.collect_set("vec_id")).alias("members"), F.first("packed").alias("packed"))
    asked = vectors.where("is_query").groupBy(F.col("key").alias("query")).agg(F.first("packed").alias("packed"))

    searched = written(hashed(classes, longest, tables, axes, 1), "buckets")
    asking = written(hashed(asked, None, tables, axes, probes), "probes")
    found = best_of_blocks(searched, asking, results + 1, block_rows)
    found = written(best_of(found.select("query", F.explode("members").alias("vec_id"), "score"), "query", results + 1), "neighbours")
    queries = vectors.where("is_query").select(F.col("vec_id").alias("query_id"), F.col("key").alias("query"))
    others = queries.join(found, "query").where("query_id != vec_id").select("query_id", "vec_id", "score")
    return best_of(others, "query_id", results).select("query_id", "rank", "vec_id", "score")


def best_of(found: DataFrame, query: str, most: int) -> DataFrame:
    """The ``most`` nearest vec_ids of each query, with their rank."""
    found = found.groupBy(query, "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy(query).orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= most)
