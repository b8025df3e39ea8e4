import math
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F
from text_rows import documents, odd_documents

from sqlmarker.llm.lexical_search import search_documents
from sqlmarker.llm.vector_search import hadamard, nearest_neighbours

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
SMALL = {capital: capital + 32 for capital in range(65, 91)}


def plain_search(docs, items, results):
    """Every document scored for every item, one by one."""
    bags = [(doc_id, Counter(TERM.findall((text or "").translate(SMALL)))) for doc_id, text in docs]
    bags = [(doc_id, bag) for doc_id, bag in bags if bag]
    total, terms = len(bags), sum(bag.total() for _, bag in bags)
    df = Counter(term for _, bag in bags for term in bag)
    wanted = {}
    for item_id, text in items:
        wanted.setdefault(item_id, set()).update(TERM.findall((text or "").translate(SMALL)))
    found = []
    for item_id, own in wanted.items():
        scored = []
        for doc_id, bag in bags:
            m = 10 + 90 * bag.total() * total // terms
            weight = lambda term: math.floor(1000 * math.log((2 * total + 2) / (2 * df[term] + 1)))
            score = sum(weight(term) * (10**9 * bag[term] // (1000 * bag[term] + 8 * m)) for term in own & bag.keys())
            if doc_id is not None and score > 0:
                scored.append((-score, doc_id))
        found += [(item_id, rank + 1, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scored)[:results])]
    return sorted(found, key=str)


def item_table(spark, rows):
    return spark.createDataFrame([(*row, "clash") for row in rows], "item_id long, text string, doc_id string")


def test_search_finds_what_scoring_every_document_finds(spark):
    draw = random.Random(4)
    words = ["tea", "Tea", "café", "x1", "日本", "a", "b", "c"]
    text = lambda most: draw.choice([" ", "-", "\n"]).join(draw.choices(words, weights=range(1, 9), k=draw.randrange(most)))
    docs = [(i, text(9)) for i in range(300)] + [(300 + i, "tea x1 tea") for i in range(40)] + [(400, "b " * 5000)]
    items = [(i, text(5)) for i in range(12)] + [(20, None), (21, ""), (22, "nowhere"), (5, "one more text"), (None, "tea")]
    for results in (1, 7):
        found = search_documents(documents(spark, docs), item_table(spark, items), results).collect()
        assert sorted(map(tuple, found), key=str) == plain_search(docs, items, results)


def test_search_of_odd_documents(spark):
    docs = odd_documents(spark)
    items = [(1, "Word it's TIE"), (2, "żółć ①"), (3, "a" * 3000)]
    found = search_documents(docs, item_table(spark, items)).collect()
    assert sorted(map(tuple, found), key=str) == plain_search([(row.doc_id, row.text) for row in docs.collect()], items, 10)
    assert search_documents(documents(spark, []), item_table(spark, items)).collect() == []
    assert search_documents(docs, item_table(spark, [])).collect() == []


def test_items_of_several_passes(spark, monkeypatch):
    from sqlmarker.llm import lexical_search

    monkeypatch.setattr(lexical_search, "ITEM_BYTES_PER_PASS", 12)
    docs = [(i, f"one two {i} {i % 7}") for i in range(50)]
    items = [(i, f"two {i}") for i in range(9)]
    found = search_documents(documents(spark, docs), item_table(spark, items), 3).collect()
    assert sorted(map(tuple, found), key=str) == plain_search(docs, items, 3)


def vector_table(spark, vectors):
    return spark.createDataFrame([(*row, "clash") for row in vectors], "vec_id long, embedding array<float>, score string")


def true_neighbours(vectors, results):
    """By comparing all pairs: (query, rank) to the neighbour and its inner product."""
    vectors = [(vec_id, np.array(own, np.float32).astype(float)) for vec_id, own in vectors]
    found = {}
    for query, one in vectors:
        if query % 20 == 0:
            near = sorted((-float((one * other).sum()), vec_id) for vec_id, other in vectors if vec_id != query and len(other) == len(one))
            found |= {(query, rank + 1): (vec_id, -score) for rank, (score, vec_id) in enumerate(near[:results])}
    return found


def same(found, expected):
    found = {(row.query_id, row.rank): (row.vec_id, row.score) for row in found}
    return found.keys() == expected.keys() and all(
        found[key][0] == vec_id and math.isclose(found[key][1], score, abs_tol=1e-12) for key, (vec_id, score) in expected.items()
    )


def test_all_buckets_together_give_the_true_neighbours(spark):
    """With vectors of unlike lengths, many copies, ties, and blocks of a few rows."""
    draw = np.random.default_rng(2)
    vectors = [(i, (draw.normal(size=6) * draw.uniform(0.1, 5)).tolist()) for i in range(300)]
    vectors += [(300 + i, [1.0, 0.0, 0.0, 2.0, 0.0, 0.0]) for i in range(90)] + [(400 + i, [float(i), 1.0]) for i in range(5)]
    odd = [(500, None), (520, [0.0] * 6), (540, [1.0, None]), (560, [float("nan"), 1.0]), (580, [float("inf")] * 6), (None, [1.0] * 6), (600, [])]
    found = nearest_neighbours(vector_table(spark, [*vectors, *odd, vectors[0], vectors[320]]), F.col("vec_id") % 20 == 0, results=5, axes=4, probes=8, block_rows=40)
    assert same(found.collect(), true_neighbours(vectors, 5))
    assert nearest_neighbours(vector_table(spark, []), F.col("vec_id") % 20 == 0).collect() == []


def test_most_true_neighbours_are_found_without_clusters(spark):
    draw = np.random.default_rng(3)
    vectors = [(i, row.tolist()) for i, row in enumerate(draw.normal(size=(3000, 48)))]
    found = {(row.query_id, row.vec_id) for row in nearest_neighbours(vector_table(spark, vectors), F.col("vec_id") % 20 == 0).collect()}
    expected = {(query, vec_id) for (query, _), (vec_id, _) in true_neighbours(vectors, 20).items()}
    assert len(found & expected) >= 0.9 * len(expected)


def test_fast_transform_is_the_hadamard_matrix():
    matrix = np.array([[1.0]])
    for _ in range(3):
        matrix = np.block([[matrix, matrix], [matrix, -matrix]])
    assert np.allclose(hadamard(np.eye(8)), matrix / np.sqrt(8))
