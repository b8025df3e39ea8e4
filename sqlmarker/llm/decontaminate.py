"""Documents that contain passages of benchmark items.

A window is a run of consecutive words of an item.  The join of windows with
documents is filtered by prefix: each window holds pairs of adjacent words, these
are ordered by how many documents have them, and since all of a window must occur
in a document, its rarest pair must.  Only where that pair stands, and the window
fits between the ends of the document, are the words of both compared.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sqlmarker.llm.common import bound_batches, free_name, written

WINDOW_WORDS = 13
BYTES_PER_PASS = 16 << 20

# Words are runs of letters, digits and all characters beyond ASCII; A-Z count as a-z.
WORD_BYTES = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else 0x20 for byte in bytes(range(256)).lower()
)


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(WORD_BYTES).split()


class CodeSet:
    """A set of positive codes that finds its members in an array quickly."""

    def __init__(self, codes):
        self.codes = np.array(sorted({*codes} - {-1}) + [np.iinfo(np.int64).max], np.int64)

    def places(self, codes: np.ndarray) -> np.ndarray:
        likely = np.flatnonzero(codes > 0)
        wanted = codes[likely]
        return likely[self.codes[np.searchsorted(self.codes, wanted)] == wanted]


class Windows:
    """The windows of some benchmark items, with word numbers in place of words."""

    def __init__(self, items: list[tuple[str | None, str | None]], size: int):
        self.numbers: dict[bytes, int] = {}
        self.items: dict[tuple[int, ...], set[str | None]] = defaultdict(set)
        for item_id, text in items:
            words = [self.numbers.setdefault(word, len(self.numbers) + 1) for word in words_of(text)]
            for start in range(max(1, len(words) - size + 1) if words else 0):
                self.items[tuple(words[start : start + size])].add(item_id)
        self.base = len(self.numbers) + 1

    def word_numbers(self, text: str | None) -> np.ndarray:
        """The number of each word; 0 stands for words that no item has."""
        words = words_of(text)
        return np.fromiter(map(self.numbers.get, words, repeat(0)), np.int64, len(words))

    def pairs(self, numbers: np.ndarray) -> np.ndarray:
        """One code for each pair of adjacent words, negative where one is in no item."""
        first, second = numbers[:-1], numbers[1:]
        return np.where((first > 0) & (second > 0), first * self.base + second, -1)


def pair_counts(docs: DataFrame, windows: Windows) -> dict[int, int]:
    """In how many documents each pair of words of the benchmark windows occurs."""
    wanted = CodeSet({code for window in windows.items for code in windows.pairs(np.array(window)).tolist()})
    shared = docs.sparkSession.sparkContext.broadcast((windows, wanted))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own, pairs = shared.value
        counts: Counter[int] = Counter()
        for batch in batches:
            for text in batch["text"]:
                codes = own.pairs(own.word_numbers(text))
                counts.update(set(codes[pairs.places(codes)].tolist()))
        yield pd.DataFrame({"pair": list(counts), "docs": list(counts.values())}, dtype="int64")

    counted = docs.select("text").mapInPandas(run, "pair long, docs long").groupBy("pair").agg(F.sum("docs").alias("docs"))
    counts = {row["pair"]: row["docs"] for row in counted.collect()}  # no more rows than the windows have pairs
    shared.destroy()
    return counts


class WindowFinder:
    """Finds windows in texts, starting from the rarest pair of words of each."""

    def __init__(self, windows: Windows, counts: dict[int, int]):
        self.windows = windows
        self.by_pair: dict[int, list[tuple[int, np.ndarray, frozenset]]] = defaultdict(list)
        self.by_word: dict[int, frozenset] = {}
        for window, items in windows.items.items():
            if len(window) == 1:
                self.by_word[window[0]] = frozenset(items)
                continue
            numbers = np.array(window, np.int64)
            pairs = windows.pairs(numbers).tolist()
            at = min(range(len(pairs)), key=lambda i: (counts.get(pairs[i], 0), pairs[i]))
            self.by_pair[pairs[at]].append((at, numbers, frozenset(items)))
        self.rare_pairs, self.single_words = CodeSet(self.by_pair), CodeSet(self.by_word)

    def find(self, text: str | None) -> tuple[int, list[dict[str, int]], list[str]]:
        """Number of words; start and end, in words, of every occurrence; ids of the items found."""
        numbers = self.windows.word_numbers(text)
        spans, items = set(), set()
        codes = self.windows.pairs(numbers)
        for place in self.rare_pairs.places(codes).tolist():
            for at, window, of_items in self.by_pair[int(codes[place])]:
                start, end = place - at, place - at + len(window)
                if start >= 0 and end <= len(numbers) and np.array_equal(numbers[start:end], window):
                    spans.add((start, end))
                    items |= of_items
        for place in self.single_words.places(numbers).tolist():
            spans.add((place, place + 1))
            items |= self.by_word[int(numbers[place])]
        return len(numbers), [{"start": a, "end": b} for a, b in sorted(spans)], sorted(i for i in items if i is not None)


def search(docs: DataFrame, finder: WindowFinder):
    shared = docs.sparkSession.sparkContext.broadcast(finder)

    @F.pandas_udf("n_words long, spans array<struct<start: int, end: int>>, item_ids array<string>")
    def found(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(map(shared.value.find, texts), columns=["n_words", "spans", "item_ids"])

    return found("text")


def text_digest() -> Column:
    return F.sha2(F.coalesce("text", F.lit("")), 256)


def written_hits(docs: DataFrame, finder: WindowFinder) -> DataFrame:
    """digest, spans and item_ids of the texts that hold windows, written so that the finder can be released."""
    shared = docs.sparkSession.sparkContext.broadcast(finder)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = ((digest, *shared.value.find(text)[1:]) for digest, text in zip(batch["digest"], batch["text"], strict=True))
            yield pd.DataFrame([row for row in found if row[1]], columns=["digest", "spans", "item_ids"])

    texts = docs.select(text_digest().alias("digest"), "text")
    hits = written(texts.mapInPandas(run, "digest string, spans array<struct<start: int, end: int>>, item_ids array<string>"), "passages")
    shared.destroy()
    return hits


def with_passages(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS, name: str = "passages") -> DataFrame:
    """Add a column of that name: n_words, spans and item_ids of the text.

    The benchmark is searched in passes of about BYTES_PER_PASS of text.  Each pass
    writes what it found and releases its windows before the next one begins, which
    bounds what the driver and each task hold.
    """
    bound_batches(docs.sparkSession)
    benchmark = benchmark.select(F.col("item_id").cast("string"), "text").distinct()
    size_of_all = benchmark.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
    passes = max(1, -(-size_of_all // BYTES_PER_PASS))
    share = F.pmod(F.xxhash64("item_id", "text"), F.lit(passes))

    def finder(one: int) -> WindowFinder:
        windows = Windows([(row[0], row[1]) for row in benchmark.where(share == one).collect()], size)
        return WindowFinder(windows, pair_counts(docs, windows))

    if passes == 1:
        return docs.withColumn(name, search(docs, finder(0)))

    @F.pandas_udf("long")
    def word_count(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: len(words_of(text))).astype("int64")

    hits = reduce(DataFrame.unionByName, [written_hits(docs, finder(one)) for one in range(passes)])
    digest, found = free_name(docs, "digest"), free_name(docs, "found")
    all_of = lambda part: F.array_sort(F.array_distinct(F.flatten(F.collect_list(part)))).alias(part)
    hits = hits.groupBy(F.col("digest").alias(digest)).agg(F.struct(all_of("spans"), all_of("item_ids")).alias(found))
    or_none = lambda part: F.coalesce(f"{found}.{part}", F.array().cast(hits.schema[found].dataType[part].dataType)).alias(part)
    together = F.struct(word_count("text").alias("n_words"), or_none("spans"), or_none("item_ids"))
    return docs.withColumn(digest, text_digest()).join(hits, digest, "left").select(*docs.columns, together.alias(name))


def words_hit(passages: str = "passages") -> Column:
    """Words inside any of the sorted spans; what several spans cover counts once."""
    return F.aggregate(
        f"{passages}.spans",
        F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("words")),
        lambda so_far, span: F.struct(
            F.greatest(so_far["end"], span["end"]).alias("end"),
            (so_far["words"] + F.greatest(F.lit(0), span["end"] - F.greatest(so_far["end"], span["start"]))).alias("words"),
        ),
        lambda total: total["words"],
    )


def contaminated(passages: str = "passages") -> Column:
    """At least a twentieth of the words come from benchmark items."""
    return (words_hit(passages) > 0) & (20 * words_hit(passages) >= F.col(f"{passages}.n_words"))


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """How much of each document comes from the benchmark.

    Returns one row per input row: doc_id, n_words, n_hit (words inside an occurring
    window), n_items, items_sha256 (of the items' ids, sorted as strings and joined by
    commas), contaminated, spans (start and end, in words, of each occurring window;
    they may overlap) and item_ids.

    An item of fewer than WINDOW_WORDS words is one window; null texts and texts
    without words have none.  Passages of an item with a null id are hit, but no id
    is listed.  Repeated rows are returned as they come; an empty benchmark hits
    nothing.  Columns other than doc_id, item_id and text are ignored.
    """
    return with_passages(docs.select("doc_id", "text"), benchmark).select(
        "doc_id",
        "passages.n_words",
        words_hit().alias("n_hit"),
        F.size("passages.item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("passages.item_ids", ",").cast("binary"), 256).alias("items_sha256"),
        contaminated().alias("contaminated"),
        "passages.spans",
        "passages.item_ids",
    )


def without_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are not contaminated, with all their columns."""
    passages = free_name(docs, "passages")
    return with_passages(docs, benchmark, name=passages).where(~contaminated(passages)).drop(passages)
