"""Ranked lexical search: the best documents of a whole collection for each item.

An item is a text whose terms are looked for.  Documents are cut down to bags of the
items' terms.  Many documents then look alike: short ones, copies, and texts that
differ only in words that no item has.  Documents with the same bag and the same length
factor form a class and have the same score for every item, so each class is scored
once and stands for its members with the smallest ids.

A term that df of N documents hold has the weight w = floor(1000 ln((2N + 2) / (2df + 1))).
A document in which it occurs tf times gets w * (10^9 tf div (1000 tf + 8m)) for it; m grows
with the document's length from 10 and is about 100 at the average length.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sqlmarker.llm.common import bound_batches, written
from sqlmarker.llm.decontaminate import words_of

RESULTS = 10
ITEM_BYTES_PER_PASS = 4 << 20
# Scores held at once while a task adds them up.
SCORES_AT_ONCE = 1 << 21


class Vocabulary:
    """The terms of some items, numbered, and which items hold each."""

    def __init__(self, items: list[tuple[object, str | None]]):
        terms: dict[object, set[bytes]] = defaultdict(set)
        for item_id, text in items:
            terms[item_id].update(words_of(text))
        self.item_ids = list(terms)
        self.numbers: dict[bytes, int] = {}
        holders: list[list[int]] = []
        for item, own in enumerate(terms.values()):
            for term in own:
                if self.numbers.setdefault(term, len(holders)) == len(holders):
                    holders.append([])
                holders[self.numbers[term]].append(item)
        self.sizes = np.array([len(own) for own in holders], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.holders = np.array([item for own in holders for item in own], np.int64)

    def bag(self, text: str | None) -> tuple[int, list[int], list[int]]:
        """Number of terms of a text; numbers and counts of those that items have, too."""
        words = words_of(text)
        found = Counter(map(self.numbers.get, words))
        found.pop(None, None)
        terms = sorted(found)
        return len(words), terms, [found[term] for term in terms]


def bags_of(docs: DataFrame, vocabulary) -> DataFrame:
    """doc_id, n, terms and counts of the documents that have any term."""

    @F.pandas_udf("n long, terms array<int>, counts array<int>")
    def bag(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(map(vocabulary.value.bag, texts), columns=["n", "terms", "counts"])

    return written(docs.select("doc_id", bag("text").alias("bag")).select("doc_id", "bag.*").where("n > 0"), "bags")


def classes_of(bags: DataFrame, documents: int, terms: int, results: int) -> DataFrame:
    """m, terms, counts and members (the smallest ids, in order) of each class of equal bags.

    No class sends more than ``results`` ids from any partition, however many copies it has.
    """
    m = F.lit(10) + F.expr(f"(CAST(90 AS DECIMAL(38, 0)) * n * {documents}) div {terms}")
    keyed = bags.where("doc_id is not null and size(terms) > 0").select(
        F.xxhash64("terms", "counts").alias("hash"), m.alias("m"), "terms", "counts", "doc_id"
    )
    same = ["hash", "m", "terms", "counts"]
    firsts = keyed.withColumn("place", F.row_number().over(Window.partitionBy(*same).orderBy("doc_id"))).where(F.col("place") <= results)
    return firsts.groupBy(*same).agg(F.sort_array(F.collect_list("doc_id")).alias("members")).drop("hash")


def best_classes(classes: DataFrame, vocabulary, weights, results: int) -> DataFrame:
    """item (its number), score and members of the best classes that each task finds for each item."""

    def scores(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
        """Scores by class and item, for some classes after another, and the first of these."""
        own, weight = vocabulary.value, weights.value
        column = lambda name: batch.column(batch.schema.get_field_index(name))
        ends = column("terms").offsets.to_numpy()
        terms, counts = (column(name).flatten().to_numpy().astype(np.int64) for name in ("terms", "counts"))
        of_class = np.repeat(np.arange(batch.num_rows), np.diff(ends))
        parts = weight[terms] * (1_000_000_000 * counts // (1000 * counts + 8 * column("m").to_numpy()[of_class]))
        shared = np.concatenate([[0], np.cumsum(own.sizes[terms])])[ends - ends[0]]
        work = shared + np.arange(batch.num_rows + 1) * len(own.item_ids)
        first = 0
        while first < batch.num_rows:
            last = max(first + 1, int(np.searchsorted(work, work[first] + SCORES_AT_ONCE, side="right")) - 1)
            start, end = ends[first] - ends[0], ends[last] - ends[0]
            fan = own.sizes[terms[start:end]]
            place = np.repeat(np.arange(start, end), fan)
            item = own.holders[np.arange(len(place)) + np.repeat(own.starts[terms[start:end]] - (np.cumsum(fan) - fan), fan)]
            found = np.zeros((last - first) * len(own.item_ids), np.int64)
            np.add.at(found, (of_class[place] - first) * len(own.item_ids) + item, parts[place])
            yield first, found.reshape(last - first, len(own.item_ids))
            first = last

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = pd.DataFrame({"item": [], "score": [], "first": [], "members": []})
        least = np.ones(len(vocabulary.value.item_ids), np.int64)
        for batch in batches:
            members = batch.column(batch.schema.get_field_index("members"))
            for first, found in scores(batch):
                rows, items = np.nonzero(found >= least)
                if not len(rows):
                    continue
                own = members.take(pa.array(rows + first)).to_pylist()
                new = pd.DataFrame({"item": items, "score": found[rows, items], "first": [ids[0] for ids in own], "members": own})
                best = pd.concat([best, new]) if len(best) else new
                best = best.sort_values(["item", "score", "first"], ascending=[True, False, True]).groupby("item").head(results)
                full = best.groupby("item")["score"].agg(["size", "min"])
                full = full[full["size"] == results]
                least[full.index.to_numpy(np.int64)] = full["min"]
        if len(best):
            yield pa.RecordBatch.from_pandas(best[["item", "score", "members"]], schema=schema, preserve_index=False)

    members = classes.schema["members"].dataType
    from_spark = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[members.elementType.simpleString()]
    schema = pa.schema([("item", pa.int32()), ("score", pa.int64()), ("members", pa.list_(from_spark))])
    return classes.mapInArrow(run, f"item int, score long, members {members.simpleString()}")


def search_pass(docs: DataFrame, items: list[tuple[object, str | None]], item_type: str, results: int) -> DataFrame:
    """Results for some of the items."""
    spark = docs.sparkSession
    own = Vocabulary(items)
    vocabulary = spark.sparkContext.broadcast(own)
    bags = bags_of(docs, vocabulary)
    documents, terms = bags.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(1))).first()
    weights = np.zeros(len(own.numbers), np.int64)
    # No more rows than the items of this pass have terms.
    for term, df in bags.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        weights[term] = math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1)))
    weights = spark.sparkContext.broadcast(weights)

    found = best_classes(classes_of(bags, documents, terms, results), vocabulary, weights, results)
    found = found.select("item", "score", F.explode("members").alias("doc_id"))
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
    names = spark.createDataFrame(list(enumerate(own.item_ids)), f"item int, item_id {item_type}")
    ranked = found.withColumn("rank", rank).where(F.col("rank") <= results).join(names, "item")
    ranked = written(ranked.select("item_id", "rank", "doc_id", "score"), "ranked")
    vocabulary.destroy()
    weights.destroy()
    return ranked


def search_documents(docs: DataFrame, items: DataFrame, results: int = RESULTS) -> DataFrame:
    """The ``results`` best documents for each item: item_id, rank (from 1), doc_id, score.

    Terms are runs of ASCII letters and digits and of all characters beyond ASCII; A-Z
    count as a-z.  A term counts once for an item.  Documents without a common term are
    not returned, so an item may have fewer results or none; equal scores are ranked by
    ascending doc_id.  Null texts have no terms.

    Rows that share an item_id are one item with the terms of all; each row of ``docs`` is
    a document, repeated ones included.  A document with a null doc_id counts in N and df
    but is never returned.  An empty table on either side gives no rows.  Other columns
    are ignored.

    Items are searched in passes of about ITEM_BYTES_PER_PASS of text, which bounds what
    the driver and each task hold of them; an item larger than that has a pass of its own
    size.  Every pass reads all documents.
    """
    bound_batches(docs.sparkSession)
    items = items.select("item_id", "text").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = max(1, -(-size // ITEM_BYTES_PER_PASS))
    share = F.pmod(F.xxhash64("item_id"), F.lit(passes))
    item_type = items.schema["item_id"].dataType.simpleString()
    of_pass = ([tuple(row) for row in items.where(share == one).collect()] for one in range(passes))
    return reduce(DataFrame.unionByName, [search_pass(docs, own, item_type, results) for own in of_pass])
