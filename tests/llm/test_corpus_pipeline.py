import random

import corpus_pipeline

LANGUAGES = {"en": "the and of with which would house water people".split(), "de": "der und nicht mit welche würde haus wasser menschen".split()}


def test_stages_drop_what_they_should_and_keep_the_rest(spark, scratch):
    draw = random.Random(11)
    text = lambda lang: " ".join(draw.choices(LANGUAGES[lang], k=80)) + f" {draw.random()}"
    rows = [(i, text(lang), lang, "s", 0) for i in range(60) for lang in [draw.choice(["en", "de"])]]
    item = " ".join(draw.choices(LANGUAGES["en"], k=20))
    near = rows[1][1].replace("0.", "1.")
    rows += [(100, "12 345", "en", "s", 0), (101, rows[0][1], "en", "s", 0), (102, near, "en", "s", 0), (103, f"{item} {text('en')}", "en", "s", 0)]
    rows += [(104, None, None, None, None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    found = corpus_pipeline.run(spark, scratch).collect()
    assert {row.doc_id for row in found} == (set(range(60)) | {101}) - {0}
    assert all(bytes(row.decoded) == row.text.encode() and len(row.token_ids) for row in found)
