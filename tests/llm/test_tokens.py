"""Packing and token files: every id comes back exactly once, in its place."""

import os
import zlib
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from weft.llm.packing import pack_documents
from weft.llm.token_files import token_starts, write_token_files
from weft.llm.tokens import ENCODED_WORDS, WordEncoder, tokenizer_file

ROWS = [(4, "A plain sentence. And another one, longer than the first!"), (1, None), (2, ""), (None, "no id"),
        (3, "  odd \t\n spacing here  é 東京 🙂 "), (9, "word " * 3000), (5, "repeated"), (5, "repeated"),
        (6, "names a special token <|endoftext|> here"), (7, "<|endoftext|>"), (8, "[UNK] <unk> <pad>")]


def ids(name, text, end):
    encoder = Tokenizer.from_file(tokenizer_file(name))
    return encoder.encode(text or "", add_special_tokens=False).ids + [end]


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs vocabulary files")
def test_packed_pieces_hold_every_token_once(spark):
    docs = spark.createDataFrame([r for r in ROWS if r[0] != 5], "doc_id long, text string")
    pieces = pack_documents(docs, tokenizer_file("word_bpe_49k.json")).collect()
    for doc_id, text in ROWS:
        if doc_id != 5:
            own = sorted((r for r in pieces if r.doc_id == doc_id), key=lambda r: r.start)
            assert [i for r in own for i in r.ids] == ids("word_bpe_49k.json", text, 1)
    sequences = {}
    for r in sorted(pieces, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sequences.get(r.sequence_id, 0)
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        sequences[r.sequence_id] = r.offset + r.length
    padding = sum(2048 - n for n in sequences.values() if n.bit_count() > 1)
    assert max(sequences.values()) <= 2048 and padding < 0.05 * sum(sequences.values())


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs vocabulary files")
def test_token_files_round_trip(spark, scratch):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string")
    write_token_files(docs, f"{scratch}/tokens", tokenizer_file("byte_bpe_50k.json"))
    rows = token_starts(spark.read.parquet(f"{scratch}/tokens")).orderBy("row_id").collect()
    ordered = sorted(ROWS, key=lambda r: (r[0] is not None, r[0] or 0))
    assert [(r.doc_id, r.ids) for r in rows] == [(d, ids("byte_bpe_50k.json", t, 2)) for d, t in ordered]
    assert [r.start for r in rows] == [0, *np.cumsum([r.n_tokens for r in rows])[:-1]]


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs vocabulary files")
def test_many_new_words_are_encoded_in_small_batches():
    encoder = WordEncoder(tokenizer_file("byte_bpe_50k.json"), max_words=30_000)
    tokenizer, batches = encoder.tokenizer, []

    class Counting:
        def encode_batch_fast(self, words, **options):
            batches.append(len(words))
            return tokenizer.encode_batch_fast(words, **options)

    encoder.tokenizer = Counting()
    texts = [" ".join(f"w{n}x" for n in range(at, at + 30_000)) for at in (0, 20_000)] + [None, "w5x."]
    found, sizes = encoder.encode(pa.array(texts))
    assert max(batches) <= ENCODED_WORDS + 2
    want = [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert sizes.tolist() == [len(w) for w in want] and found.tolist() == sum(want, [])


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs vocabulary files")
def test_words_joined_by_marks_are_encoded_once_each():
    encoder = WordEncoder(tokenizer_file("byte_bpe_50k.json"))
    tokenizer, encoded = encoder.tokenizer, []

    class Counting:
        def encode_batch_fast(self, words, **options):
            encoded.extend(words)
            return tokenizer.encode_batch_fast(words, **options)

    encoder.tokenizer = Counting()
    texts = [" ".join(f"a{m}b,c{n}d" for n in range(100)) for m in range(100)]
    found, sizes = encoder.encode(pa.array(texts))
    assert len(encoded) == len(set(encoded)) <= 300
    assert found.tolist() == sum((tokenizer.encode(t, add_special_tokens=False).ids for t in texts), [])


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs vocabulary files")
@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_equal_those_of_whole_texts_beside_any_white_space_and_mark(name):
    encoder = WordEncoder(tokenizer_file(name), max_words=50)
    parts = ["a", "é", "З", "×", "İ", "7", "…", "東", " ", "\n", "\t", "\x85", "\xa0", "\u2003", "\u3000", ".", ";", "'s", "\0"]
    texts = [None, "", *("x" + "".join(p) + "y" for p in product(parts, repeat=3)), *parts, "long" * 5000]
    want = [encoder.tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]
    for _ in range(2):
        found, sizes = encoder.encode(pa.array(texts))
        assert sizes.tolist() == [len(w) for w in want] and found.tolist() == sum(want, [])
