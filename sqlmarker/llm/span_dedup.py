"""Passages that repeat across documents, removed from all but the first.

Runs of consecutive sentences are hashed and grouped over all documents.  At every
sentence the shortest run of at least MIN_SENTENCES sentences and MIN_WORDS words
begins, and one ends; so each repeated passage of that size is covered to its last
sentence.  A run can only repeat if all its sentences do, so single sentences are
counted first, and runs are made of those that occur more than once.
"""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pandas as pd
import regex
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sqlmarker.llm.common import bound_batches, written

MIN_SENTENCES = 2
MIN_WORDS = 15
LONG_SENTENCE = 25
# A sentence goes up to its end mark and the white space behind it, or up to a line end.
SENTENCE = regex.compile(r"[^.!?\n]*(?:[.!?]+(?:\s+|$|(?=\S))|\n\s*|$)")


WORD = regex.compile(r"\s*\S+\s*")


def phrases(sentence: str) -> list[tuple[str, int]]:
    """Parts of a long sentence with their numbers of words.

    The words themselves tell where a part ends, about one in eight, so a passage is cut
    at the same places whatever stands before it.
    """
    found, part = [], []
    for word in WORD.findall(sentence):
        part.append(word)
        if crc32(word.strip().encode()) % 8 == 0 or len(part) == LONG_SENTENCE:
            found.append(("".join(part), len(part)))
            part = []
    return [*found, ("".join(part), len(part))] if part else found


def sentences(text: str) -> list[tuple[str, int]]:
    """The sentences of a text with their numbers of words; joined, they are the text.

    A sentence of more than LONG_SENTENCE words counts as several.
    """
    found = []
    for part in SENTENCE.findall(text):
        count = len(part.split())
        if count > LONG_SENTENCE:
            found += phrases(part)
        elif part:
            found.append((part, count))
    return found


def runs(counts: list[int]) -> list[tuple[int, int]]:
    """(start, end) of the shortest runs that begin or end at each sentence, by the sentences' numbers of words."""
    words = np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])
    starts, ends = np.arange(len(counts)), np.arange(1, len(counts) + 1)
    forward = np.maximum(np.searchsorted(words, words[:-1] + MIN_WORDS), starts + MIN_SENTENCES)
    backward = np.minimum(np.searchsorted(words, words[1:] - MIN_WORDS, side="right") - 1, ends - MIN_SENTENCES)
    begin, finish = forward < len(words), backward >= 0
    found = set(zip(starts[begin].tolist(), forward[begin].tolist(), strict=True))
    return sorted(found | set(zip(backward[finish].tolist(), ends[finish].tolist(), strict=True)))


def hashed_sentences(text: str) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash and the number of words of each sentence."""
    parts = sentences(text)
    hashes = np.array([xxhash.xxh3_64_intdigest(" ".join(part.split()).encode()) for part, _ in parts], np.uint64)
    return hashes.view(np.int64), np.array([count for _, count in parts], np.int8)


def hashed_runs(repeated) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Per run: the two halves of its 128-bit hash, start, end, and whether the text had it before.

    ``repeated`` has place, words and hash of the sentences of a text that runs may hold.
    """
    parts = sorted((part["place"], part["words"], part["hash"]) for part in repeated)
    places, counts, hashes = (np.array(column, np.int64) for column in zip(*parts, strict=True))
    gaps = np.flatnonzero(np.diff(places) != 1) + 1
    found, of_run = [], []
    for first, last in zip([0, *gaps.tolist()], [*gaps.tolist(), len(places)], strict=True):
        for start, end in runs(counts[first:last]):
            found.append((places[first] + start, places[first] + end))
            of_run.append(xxhash.xxh3_128_digest(hashes[first + start : first + end].tobytes()))
    seen: set[bytes] = set()
    again = []
    for digest in of_run:
        again.append(digest in seen)
        seen.add(digest)
    halves = np.frombuffer(b"".join(of_run), np.int64).reshape(-1, 2)
    spans = np.array(found, np.int32).reshape(-1, 2)
    return halves[:, 0], halves[:, 1], spans[:, 0], spans[:, 1], np.array(again, bool)


def without_runs(text: str, spans) -> tuple[str, int, int]:
    """The text without the sentences in ``spans``, its sentences, and how many went."""
    parts = [part for part, _ in sentences(text)]
    gone = np.zeros(len(parts), bool)
    for span in spans if spans is not None else ():
        gone[span["start"] : span["end"]] = True
    return "".join(part for part, out in zip(parts, gone, strict=True) if not out), len(parts), int(gone.sum())


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Remove every repeated run of sentences except its first occurrence.

    Returns one row per input row: doc_id, text (without the repeats), n_sentences,
    n_removed.  A run stays in the document with the smallest doc_id, at its first
    place there.  White space inside a sentence does not matter.  A null text counts
    as empty.  Rows that share a doc_id count as one document: what they have in
    common stays in each.  From a row with a null doc_id only repeats within its own
    text are removed.  Other columns of ``docs`` are ignored.
    """

    @F.pandas_udf("h1 array<long>, h2 array<long>, start array<int>, end array<int>, again array<boolean>")
    def hashed(repeated: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(map(hashed_runs, repeated), columns=["h1", "h2", "start", "end", "again"])

    @F.pandas_udf("hash array<long>, words array<byte>")
    def parted(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(map(hashed_sentences, texts), columns=["hash", "words"])

    @F.pandas_udf("text string, n_sentences int, n_removed int")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        unpack = zstandard.ZstdDecompressor().decompress
        texts = (unpack(text).decode() for text in texts)
        return pd.DataFrame(map(without_runs, texts, spans), columns=["text", "n_sentences", "n_removed"])

    @F.pandas_udf("binary")
    def packed(texts: pd.Series) -> pd.Series:
        packer = zstandard.ZstdCompressor(level=3)
        return texts.map(lambda text: packer.compress(text.encode()))

    bound_batches(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    docs = docs.select("doc_id", text.alias("text"), F.hash(text).alias("version"))
    parts = docs.select("doc_id", "version", parted("text").alias("s"))
    parts = parts.select("doc_id", "version", F.posexplode(F.arrays_zip("s.hash", "s.words")).alias("place", "s"))
    parts = written(parts.select("doc_id", "version", "place", "s.*"), "sentences")
    # Written before the join, so that Spark can split the places of one sentence among tasks.
    several = written(parts.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("hash"), "repeated_sentences")
    # As a set, since equal rows bring the same sentences.
    repeated = parts.join(several, "hash", "left_semi").groupBy("doc_id", "version").agg(F.collect_set(F.struct("place", "words", "hash")).alias("repeated"))
    found = repeated.select("doc_id", "version", hashed("repeated").alias("r"))
    found = found.select("doc_id", "version", F.explode(F.arrays_zip("r.h1", "r.h2", "r.start", "r.end", "r.again")).alias("r"))
    found = written(found.select("doc_id", "version", "r.*"), "runs")
    shared = found.groupBy("h1", "h2").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    shared = written(shared.where("first < last").select("h1", "h2", "first"), "repeated_runs")
    repeated = found.join(shared, ["h1", "h2"]).where("doc_id > first").select("doc_id", "version", "start", "end")
    repeated = repeated.unionByName(found.where("again").select("doc_id", "version", "start", "end"))
    spans = repeated.groupBy("doc_id", "version").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    # Whole texts are dealt out here; compressed one by one they take less disk than in Spark's own blocks.
    docs = docs.select("doc_id", "version", packed("text").alias("packed"))
    same = docs["doc_id"].eqNullSafe(spans["doc_id"]) & (docs["version"] == spans["version"])
    marked = docs.join(spans, same, "left").select(docs["doc_id"], cut("packed", "spans").alias("c"))
    return marked.select("doc_id", "c.*")
