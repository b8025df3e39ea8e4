import random

from pyspark.sql import functions as F
from text_rows import ODD_TEXTS, documents, odd_documents

from sqlmarker.llm.language_id import fit_languages, held_out, keep_languages, predict_languages
from sqlmarker.llm.quality import score_quality, with_expected

WORDS = {
    "en": "the and of with which would through house water people think about should world where".split(),
    "de": "der und nicht mit welche würde durch haus wasser menschen denken über sollte welt schön".split(),
    "fr": "le et pas avec laquelle serait maison eau gens penser sur devrait monde où beaucoup".split(),
    "es": "el y no con cual sería casa agua gente pensar sobre debería mundo dónde mucho".split(),
}


def texts(count):
    draw = random.Random(7)
    return [(i, " ".join(draw.choices(WORDS[lang], k=12)), lang) for i in range(count) for lang in [draw.choice(list(WORDS))]]


def test_languages_of_held_out_documents(spark):
    rows = texts(400)
    docs = spark.createDataFrame([*rows, (1000, "text without a language", None)], "doc_id long, text string, lang string")
    model = fit_languages(docs)
    held = {row.doc_id for row in docs.where(held_out()).collect()}
    found = {row.doc_id: row for row in predict_languages(docs.drop("lang"), model).collect()}
    right = [found[doc_id].lang_pred == lang for doc_id, _, lang in rows if doc_id in held]
    assert len(right) > 50 and sum(right) >= 0.95 * len(right)
    assert all(0 <= row.score <= 1 for row in found.values())

    odd = {row.doc_id: row for row in predict_languages(odd_documents(spark), model).collect() if row.doc_id is not None}
    assert [odd[i].lang_pred == "und" for i in range(4)] == [True] * 4
    assert all(row.lang_pred in WORDS for i, row in odd.items() if i > 3)
    kept = keep_languages(odd_documents(spark), model)
    assert kept.columns == odd_documents(spark).columns and kept.count() == len(ODD_TEXTS) - 4 + 3


def test_without_labelled_documents_no_language_is_known(spark):
    docs = documents(spark, [(1, "some text"), (2, None)]).withColumn("lang", F.lit(None).cast("string"))
    assert {row.lang_pred for row in predict_languages(docs, fit_languages(docs)).collect()} == {"und"}


def test_quality_draws_small_sites_towards_the_rest(spark):
    draw = random.Random(9)
    good = lambda: " ".join(draw.choices(WORDS["en"], k=60)).capitalize() + "."
    bad = lambda: "### $$$ BUY!!! " * 20
    rows = [(i, good() if i % 20 else bad(), "fine") for i in range(200)] + [(200 + i, bad(), "junk") for i in range(60)] + [(300, bad(), "new"), (301, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("quality", F.lit("clash"))
    labels = spark.createDataFrame([(i, int("###" not in (text or "###"))) for i, text, _ in rows[::2]] + [(None, 1), (1, None)], "doc_id long, quality int")
    found = {row.doc_id: row for row in score_quality(docs, labels, F.col("source"), F.lit("all")).collect()}
    assert len(found) == len(rows)
    assert all(found[i].good == ("###" not in text) for i, text, _ in rows if text)
    assert found[200].expected < found[300].expected < found[0].expected

    empty = score_quality(docs.limit(0), labels, F.col("source"), F.lit("all"))
    assert empty.collect() == []
    unlabelled = score_quality(docs, labels.limit(0), F.col("source"), F.lit("all")).collect()
    assert {row.own for row in unlabelled} == {0.5}


def plain_expected(rows):
    """The same means in plain Python: (host, path, own) to what the other rows say."""
    def groups(key):
        found = {}
        for row in rows:
            found.setdefault(key(row), []).append(row[2])
        return found

    def half(found, towards):
        n = sum(map(len, found.values()))
        if n == len(found):
            return 1e9
        mean = {key: sum(own) / len(own) for key, own in found.items()}
        inside = max(1e-6, sum((x - mean[key]) ** 2 for key, own in found.items() for x in own) / (n - len(found)))
        between = sum(len(own) * (mean[key] - towards(key)) ** 2 for key, own in found.items())
        return inside / max(1e-6, (between - len(found) * inside) / n)

    hosts, paths = groups(lambda row: row[0]), groups(lambda row: row[:2])
    whole = sum(row[2] for row in rows) / len(rows)
    of_host = half(hosts, lambda host: whole)
    of_path = half(paths, lambda key: (sum(hosts[key[0]]) + of_host * whole) / (len(hosts[key[0]]) + of_host))
    for host, path, own in rows:
        towards = (whole * len(rows) - own) / (len(rows) - 1)
        for others, weight in ((hosts[host], of_host), (paths[host, path], of_path)):
            towards = (sum(others) - own + weight * towards) / (len(others) - 1 + weight)
        yield towards


def test_expected_quality_equals_plain_means_of_the_other_documents(spark):
    draw = random.Random(3)
    for size in (2, 30, 200):
        rows = [(host, draw.choice("xyz"), min(1.0, draw.random() * (1 + ord(host) % 4) / 3)) for host in draw.choices("aaaaabcdefgh", k=size)]
        table = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id int, host string, path string, own double")
        found = {row.doc_id: row.expected for row in with_expected(table).collect()}
        assert all(abs(found[i] - expected) < 1e-6 for i, expected in enumerate(plain_expected(rows)))


def test_quality_by_words_alone(spark):
    draw = random.Random(5)
    # Both kinds look alike but for some of their words.
    words = [WORDS["en"] + ["casino", "jackpot"], WORDS["en"] + ["reason", "chapter"]]
    rows = [(i, " ".join(draw.choices(words[i % 2], k=60)), "here") for i in range(600)]
    docs = spark.createDataFrame([*rows, (600, "word " * 200_000, "here"), (601, None, None)], "doc_id long, text string, source string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(600)], "doc_id long, quality int")
    found = {row.doc_id: row.good for row in score_quality(docs, labels, F.col("source"), F.lit("all")).collect()}
    unseen = [row.doc_id for row in docs.where(held_out() & F.col("doc_id").between(0, 599)).collect()]
    assert len(found) == 602 and len(unseen) > 100
    assert sum(found[i] == bool(i % 2) for i in unseen) >= 0.95 * len(unseen)
