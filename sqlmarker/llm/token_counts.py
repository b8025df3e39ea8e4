"""Token counts of a SentencePiece BPE vocabulary, without making the tokens.

Merging works on a linked list of symbols and a heap of adjacent pairs: the pair
with the best score is merged first, the leftmost one on a tie.  Every merge
removes one symbol, so the count is the number of first symbols less the merges.
"""

from __future__ import annotations

import heapq
import re
from functools import lru_cache

import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sqlmarker.llm.common import Memo, bound_batches, file_bytes

SPACE = "▁"  # how the vocabulary writes a space
PROBE = "  A probe: éﬁ① 日本\n\t12,5  <s> "


class PieceCounter:
    """Counts tokens as the SentencePiece library would for one BPE model with byte fallback."""

    def __init__(self, model: bytes):
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.cost = {
            library.id_to_piece(i).replace(SPACE, " "): -library.get_score(i)
            for i in range(library.get_piece_size())
            if not (library.is_control(i) or library.is_unknown(i) or library.is_byte(i))
        }
        longer = [piece for piece in self.cost if len(piece) > 1]
        # Where no piece spans the end of a word or of a line, no merge does, and words are counted alone.
        self.by_word = not any(re.search("[^ ] |\n", piece) for piece in longer)
        self.chunks = re.compile(" *[^ \n]+| +|\n" if self.by_word else "(?s).+")
        self.by_chunk = Memo(self.merged_length)
        self.of_word = Memo(self.word_length)
        if self.count(PROBE) != len(library.encode(PROBE)):
            raise ValueError("only BPE models with byte fallback and without text normalisation are supported")

    def word_length(self, word: str) -> int:
        """Tokens of a word with the space before it, or with the line end that it begins with."""
        if word[0] == "\n":
            return self.merged_length("\n") + self.merged_length(word[1:])
        return self.merged_length(" " + word)

    def merged_length(self, chunk: str) -> int:
        """Tokens of a piece of text whose merges stay inside it."""
        cost = self.cost
        symbols = list(chunk)
        count = sum(1 if symbol in cost else len(symbol.encode()) for symbol in symbols)
        before = list(range(-1, len(symbols) - 1))
        after = [*range(1, len(symbols)), -1]
        heap = []
        for i in range(len(symbols) - 1):
            pair = symbols[i] + symbols[i + 1]
            if pair in cost:
                heap.append((cost[pair], i, i + 1, pair))
        heapq.heapify(heap)
        while heap:
            _, left, right, pair = heapq.heappop(heap)
            if not symbols[left] or not symbols[right] or symbols[left] + symbols[right] != pair:
                continue  # one of the two has been merged since
            symbols[left], symbols[right] = pair, ""
            count -= 1
            after[left] = after[right]
            if after[left] >= 0:
                before[after[left]] = left
            for i, j in ((before[left], left), (left, after[left])):
                if i >= 0 and j >= 0 and (new := symbols[i] + symbols[j]) in cost:
                    heapq.heappush(heap, (cost[new], i, j, new))
        return count

    def count(self, text: str) -> int:
        if not text:
            return 0
        text = text.replace(SPACE, " ")
        if self.by_word:
            # The usual case: single spaces between words.  A word after a line end keeps that line end.
            words = text.replace("\n", " \n").split(" ")
            if all(words):
                return sum(map(self.of_word.__getitem__, words))
        return sum(map(self.by_chunk.__getitem__, self.chunks.findall(" " + text)))


@lru_cache(maxsize=2)
def counter(model: bytes) -> PieceCounter:
    return PieceCounter(model)


def count_tokens(docs: DataFrame, model_path: str, limit: int = 4096) -> DataFrame:
    """Bytes and tokens of every text, and whether the tokens exceed ``limit``.

    Returns one row per input row: doc_id, n_bytes, n_tokens, over_limit.  A null
    text counts as empty: no bytes, no tokens.  Repeated rows and null ids are
    returned as they come; other columns of ``docs`` are ignored.
    """
    bound_batches(docs.sparkSession)
    model = docs.sparkSession.sparkContext.broadcast(file_bytes(model_path))

    @F.pandas_udf("long")
    def tokens(texts: pd.Series) -> pd.Series:
        return texts.map(counter(model.value).count).astype("int64")

    text = F.coalesce("text", F.lit(""))
    return docs.select(
        "doc_id", F.octet_length(text).cast("long").alias("n_bytes"), tokens(text).alias("n_tokens")
    ).withColumn("over_limit", F.col("n_tokens") > limit)
