"""Byte-level BPE: texts to token ids and back, with the merges of the rank file.

A text is split by a pattern and every match is encoded by itself.  Instead of
merging pairs one after another, the encoder takes the longest token at each
position and steps back where two neighbours could not stand side by side after
merging.  A row of tokens is what merging gives exactly if all its neighbours are
compatible, and a prefix has only one such row, so no position is tried twice.
"""

from __future__ import annotations

import base64
import re
from functools import lru_cache
from math import inf

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sqlmarker.llm.common import Memo, bound_batches, file_bytes, free_name

# Words, matches and pairs of tokens whose results are remembered in each Python process.
MEMO_ENTRIES = 400_000

# Where spaces or line ends stand alone between words, each word can be split by itself.
NOT_PLAIN = re.compile(r"\s\s|[^\S \n]|^\s|\s$")

# The split pattern that the rank files are made for.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class ByteBpe:
    """Encoder and decoder for one rank file (base64 token and rank per line)."""

    def __init__(self, rank_file: bytes, pattern: str = SPLIT_PATTERN):
        # pyahocorasick searches text, so each byte is written as the Latin-1 character of its value.
        pairs = sorted((int(rank), base64.b64decode(token)) for token, rank in map(bytes.split, rank_file.splitlines()))
        self.token_bytes = {rank: token for rank, token in pairs}
        self.ids = {token.decode("latin-1"): rank for rank, token in pairs}
        self.split = regex.compile(pattern)
        self.plain_words = pattern == SPLIT_PATTERN
        self.merges: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int]] = {}
        self.neighbours = Memo(self.compatible, MEMO_ENTRIES)
        self.shorter: dict[int, int] = {}
        self.backwards = ahocorasick.Automaton()
        for text, rank in self.ids.items():  # by rank: parts come before what they form
            if len(text) == 1 or self.find_parts(text, rank):
                self.backwards.add_word(text[::-1], (rank, len(text)))
        self.backwards.make_automaton()
        for text, rank in self.ids.items():
            ends = (self.ids.get(text[:end]) for end in range(len(text) - 1, 0, -1))
            self.shorter[rank] = next((i for i in ends if i is not None and self.reachable(i)), -1)
        self.neighbours.clear()
        self.by_piece = Memo(lambda piece: np.array(self.encode_piece(piece), np.int32).tobytes(), MEMO_ENTRIES)
        self.by_word = Memo(self.encode_word, MEMO_ENTRIES)

    def reachable(self, rank: int) -> bool:
        return rank in self.parts or len(self.token_bytes[rank]) == 1

    def find_parts(self, text: str, rank: int) -> bool:
        """Record the two tokens whose merge makes this one; false if no merges lead to it."""
        for end in range(len(text) - 1, 0, -1):
            left, right = self.ids.get(text[:end], inf), self.ids.get(text[end:], inf)
            if left < rank and right < rank and self.compatible((left, right)):
                self.merges[left, right] = rank
                self.parts[rank] = (left, right)
                return True
        return False

    def compatible(self, pair: tuple[int, int]) -> bool:
        """Whether merging leaves the border between two adjacent tokens as it is.

        Goes back in time, undoing the later of the two tokens beside the border.
        A merge across the border breaks it if it comes while both of its parts
        stand there; of equal merges, the left one comes first.
        """
        left, right = pair
        left_ends = right_ends = inf
        while True:
            across = self.merges.get((left, right), inf)
            if across < left_ends and across <= right_ends and across < inf:
                return False
            if left > right and left in self.parts:
                left_ends, left = left, self.parts[left][1]
            elif right in self.parts:
                right_ends, right = right, self.parts[right][0]
            elif left in self.parts:
                left_ends, left = left, self.parts[left][1]
            else:
                return True

    def encode_piece(self, piece: str) -> tuple[int, ...]:
        """Ids of one match of the split pattern."""
        text = piece.encode().decode("latin-1")
        if text in self.ids:
            return (self.ids[text],)
        size = len(text)
        longest: list[int] = [-1] * size
        most = [0] * size
        for end, (rank, length) in self.backwards.iter(text[::-1]):
            start = size - 1 - end
            if length > most[start]:
                most[start], longest[start] = length, rank
        neighbours, shorter, token_bytes = self.neighbours, self.shorter, self.token_bytes
        dead = bytearray(size + 1)  # positions that no row of tokens can go on from
        found: list[int] = []
        at, token = 0, longest[0]
        while at < size:
            if token < 0:
                dead[at] = 1
                token = found.pop()
                at -= len(token_bytes[token])
                token = shorter[token]
                continue
            end = at + len(token_bytes[token])
            if dead[end] or (found and not neighbours[found[-1], token]):
                token = shorter[token]
                continue
            found.append(token)
            at = end
            token = longest[at] if at < size else -1
        return tuple(found)

    def encode_word(self, word: str) -> bytes:
        """Ids of a word with the space before it, or with the line end that it begins with."""
        return self.encode_pieces(word if word[0] == "\n" else " " + word)

    def encode_pieces(self, text: str) -> bytes:
        return b"".join(map(self.by_piece.__getitem__, self.split.findall(text)))

    def encode(self, text: str) -> np.ndarray:
        if not text or not self.plain_words or NOT_PLAIN.search(text):
            return np.frombuffer(self.encode_pieces(text), np.int32)
        first, *words = text.replace("\n", " \n").split(" ")
        return np.frombuffer(self.encode_pieces(first) + b"".join(map(self.by_word.__getitem__, words)), np.int32)

    def decode(self, ids) -> bytes:
        return b"".join(map(self.token_bytes.__getitem__, ids.tolist()))


@lru_cache(maxsize=2)
def coder(rank_file: bytes) -> ByteBpe:
    return ByteBpe(rank_file)


def with_token_ids(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Add the ids of every text, without special tokens, as column ``token_ids``.

    A null or empty text has an empty array.  Repeated rows are returned as they come;
    a column of that name is replaced.
    """
    bound_batches(docs.sparkSession)
    ranks = docs.sparkSession.sparkContext.broadcast(file_bytes(ranks_path))

    @F.pandas_udf("array<int>")
    def encode(texts: pd.Series) -> pd.Series:
        return texts.map(coder(ranks.value).encode)

    # Spark must not encode anew for each column that is made from the ids.
    encode = encode.asNondeterministic()
    return docs.withColumn("token_ids", encode(F.coalesce("text", F.lit(""))))


def with_decoded(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Add the bytes that ``token_ids`` stand for, as column ``decoded`` (null ids: null)."""
    ranks = encoded.sparkSession.sparkContext.broadcast(file_bytes(ranks_path))

    @F.pandas_udf("binary")
    def decode(ids: pd.Series) -> pd.Series:
        own = coder(ranks.value)
        return ids.map(lambda one: None if one is None else own.decode(one))

    return encoded.withColumn("decoded", decode("token_ids"))


def with_round_trip(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Add ``token_ids`` and, decoded from them, ``decoded``, as the two functions above do.

    Both come from one Python process, where two in a row would each hold a tokenizer
    with all that it remembers.
    """
    bound_batches(docs.sparkSession)
    ranks = docs.sparkSession.sparkContext.broadcast(file_bytes(ranks_path))

    @F.pandas_udf("token_ids array<int>, decoded binary")
    def round_trip(texts: pd.Series) -> pd.DataFrame:
        own = coder(ranks.value)
        ids = texts.map(own.encode)
        return pd.DataFrame({"token_ids": ids, "decoded": ids.map(own.decode)})

    both = free_name(docs, "coded")
    coded = docs.withColumn(both, round_trip.asNondeterministic()(F.coalesce("text", F.lit(""))))
    return coded.withColumns({name: F.col(f"{both}.{name}") for name in ("token_ids", "decoded")}).drop(both)


def token_digests(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Per text: tokens, and SHA-256 of the ids and of the decoded bytes.

    The digests let two runs, or a run and another tokenizer, be compared without
    keeping the ids; decoded_sha256 equals the digest of the text itself.  A null text
    counts as empty; repeated rows and null ids are returned as they come.
    """
    coded = with_round_trip(docs.select("doc_id", "text"), ranks_path)
    return coded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
