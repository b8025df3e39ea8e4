import base64
import hashlib
import os
import random

import sentencepiece
import tiktoken
from text_rows import documents, odd_documents

from sqlmarker.llm import jobs
from sqlmarker.llm.byte_bpe import SPLIT_PATTERN, ByteBpe, token_digests, with_decoded, with_token_ids
from sqlmarker.llm.token_counts import PieceCounter, count_tokens

RANKS, PIECES = jobs.vocabulary(jobs.BYTE_RANKS), jobs.vocabulary(jobs.PIECE_MODEL)


def reference_encoding():
    with open(RANKS, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def random_texts(count):
    parts = ["a", "aa", " ", "  ", "\n", "é", "日", "<s>", "▁", "th", "ing", "\t", "\x00", "🙂", "0", "'s", "　", "\r", "."]
    draw = random.Random(1)
    return ["".join(draw.choices(parts, k=draw.randint(0, 50))) for _ in range(count)]


def test_ids_equal_those_of_the_reference_library():
    own, library = ByteBpe(open(RANKS, "rb").read()), reference_encoding()
    for text in random_texts(3000):
        ids = own.encode(text)
        assert ids.tolist() == library.encode_ordinary(text)
        assert own.decode(ids) == text.encode()


def test_counts_equal_those_of_the_reference_library():
    own, library = PieceCounter(open(PIECES, "rb").read()), sentencepiece.SentencePieceProcessor(model_file=PIECES)
    for text in random_texts(3000):
        assert own.count(text) == len(library.encode(text))


def test_byte_tokens_of_odd_rows(spark):
    docs, library = odd_documents(spark), reference_encoding()
    ids = lambda text: ",".join(map(str, library.encode_ordinary(text or "")))
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    expected = sorted(
        (str(row.doc_id), len(library.encode_ordinary(row.text or "")), sha(ids(row.text)), sha(row.text or "")) for row in docs.collect()
    )
    assert sorted((str(row[0]), *row[1:]) for row in token_digests(docs, RANKS).collect()) == expected
    coded = with_decoded(with_token_ids(docs, RANKS), RANKS)
    assert all(bytes(row.decoded) == (row.text or "").encode() for row in coded.collect())


def test_piece_counts_of_odd_rows(spark):
    docs, library = odd_documents(spark), sentencepiece.SentencePieceProcessor(model_file=PIECES)
    size = lambda text: len(library.encode(text or ""))
    expected = sorted((str(r.doc_id), len((r.text or "").encode()), size(r.text), size(r.text) > 100) for r in docs.collect())
    assert sorted((str(row[0]), *row[1:]) for row in count_tokens(docs, PIECES, limit=100).collect()) == expected


def test_empty_table(spark):
    docs = documents(spark, [])
    assert token_digests(docs, RANKS).collect() == [] and count_tokens(docs, PIECES).collect() == []
    assert os.path.basename(RANKS) == jobs.BYTE_RANKS
