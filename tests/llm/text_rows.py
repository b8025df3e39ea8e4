"""Small tables with odd rows, shared by the tests of the text operators."""

ODD_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "a",
    "Tie tie TIE.",
    "tabs\tand\r\nline ends  and   spaces ",
    "żółć 日本語 🙂 ﬁ ① ½  x　y",
    "<|endoftext|> <s> </s> ▁▁x",
    "a" * 3000,
    "word " * 4000,
    "it's we'll 12,345.67 --- ### $$$",
]


def documents(spark, rows, schema="doc_id long, text string, lang string, source string, n_chars long, TOKEN string, name string"):
    """Documents from (doc_id, text) pairs, with columns that other tables may have, too."""
    rows = [(doc_id, text, "en", "here", 0, "x", "y") for doc_id, text in rows]
    return spark.createDataFrame(rows, schema)


def odd_documents(spark):
    rows = list(enumerate(ODD_TEXTS))
    return documents(spark, [*rows, rows[5], rows[5], (None, "no id"), (None, None)])
