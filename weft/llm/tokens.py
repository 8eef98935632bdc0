"""Fast, exact encoding of many texts with a ``tokenizers`` file.

Byte-pair encoding of a text never crosses the boundary between a non-space
character and the space or line break after it, nor that between a letter or
digit and a mark such as a comma after it, so a text's ids are its words' ids in
a row.
Words repeat far more often than they are new, so each worker encodes every
distinct word once and looks the others up. Words and ids are kept and looked up
as whole arrays.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: bytes of text encoded at a time: the more, the more often a word is known
ENCODED_BYTES = 12 << 20
#: new words encoded at a time
ENCODED_WORDS = 20_000
#: bytes that a remembered word and its ids may take on average
WORD_BYTES = 64

#: what a byte of text can be; a letter of two bytes is a first and a second one
_GAP, _WHITE, _MARK, _LETTER, _FIRST, _SECOND = 1, 2, 4, 8, 16, 32
_KINDS = bytes(
    _GAP * (c in b" \n") | _WHITE * (c in b" \t\n\v\f\r\x1c\x1d\x1e\x1f")
    # marks that are encoded apart from a letter or digit before them
    | _MARK * (c in b".,;:!?$&*#%") | _LETTER * (c < 128 and chr(c).isalnum())
    # most accented Latin and Cyrillic letters; those after C4 hold one that lower-casing turns into a letter and a
    # sign, and 97 and B7 can end a sign
    | _FIRST * (c in b"\xc3\xc5\xd0\xd1") | _SECOND * (128 <= c < 192 and c not in b"\x97\xb7")
    for c in range(256))
#: white space of two and of three bytes, and as many bytes of plain white space
_WIDE_WHITE = [(r"[\x{85}\x{a0}]", "\t\t"),
               (r"[\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]", "\t\t\t")]


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary file in ``folder``, by default the folder that
    the environment variable ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts (large strings) in a row, and where each text
    begins, with the end of the last."""
    _, ends, data = texts.buffers()
    ends = np.frombuffer(ends, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    return np.frombuffer(data or b"", np.uint8)[ends[0]:ends[-1]], ends - ends[0]


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Cut texts (large strings) where encoding never crosses: before a single
    space or line break, and before a mark that follows a letter or digit. Returns
    all words in a row and the number of each text's first word, with the number
    of words at the end."""
    data, ends = _text_bytes(texts)
    for white, same_size in _WIDE_WHITE:
        if pc.any(pc.match_substring_regex(texts, white)).as_py():
            texts = pc.replace_substring_regex(texts, white, same_size)
    kinds = np.frombuffer(_text_bytes(texts)[0].tobytes().translate(_KINDS), np.uint8)
    starts = np.zeros(len(data) + 1, bool)
    starts[1:-2] = (kinds[1:-1] & _GAP != 0) & ((kinds[:-2] | kinds[2:]) & _WHITE == 0)
    letter = kinds & _LETTER != 0
    letter[1:] |= (kinds[:-1] & _FIRST != 0) & (kinds[1:] & _SECOND != 0)
    starts[1:-1] |= (kinds[1:] & _MARK != 0) & letter[:-1]
    starts[ends] = True
    starts = np.flatnonzero(starts)
    words = pa.Array.from_buffers(pa.large_string(), len(starts) - 1,
                                  [None, pa.py_buffer(starts), pa.py_buffer(data)])
    return words, np.searchsorted(starts, ends)


class WordEncoder:
    """Encodes texts as ``Tokenizer.encode(text, add_special_tokens=False)``
    does. A text that names a special token is encoded as a whole.

    ``max_words`` bounds the words remembered from call to call, and with them
    the memory. When there are more, or they are long, the half used last stays.
    """

    def __init__(self, path: str, max_words: int = 1_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        special = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self._special = "|".join(special)
        self.max_words = max_words
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.large_binary())
        self._last_use = np.empty(0, np.int64)
        self._calls = 0

    def _encode_new(self, words: pa.Array) -> pa.Array:
        """The ids of each word, as bytes."""
        texts = words.to_numpy(zero_copy_only=False).tolist()
        found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        ends = np.cumsum([0, *map(len, found)]) * 4
        ids = np.fromiter(chain.from_iterable(found), np.uint32, ends[-1] // 4)
        return pa.Array.from_buffers(pa.large_binary(), len(found), [None, pa.py_buffer(ends), pa.py_buffer(ids)])

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """The ids of each of some distinct words, as bytes."""
        # a table of the given words is smaller than one of the remembered words
        matches = pc.index_in(self._words, words)
        places = np.full(len(words), -1)
        places[matches.drop_null()] = np.flatnonzero(matches.is_valid())
        new = words.filter(pa.array(places < 0))
        places[places < 0] = np.arange(len(self._words), len(self._words) + len(new))
        # a few words at a time, as Python's objects take many times the memory of the ids
        self._ids = pa.concat_arrays([self._ids, *(self._encode_new(new.slice(at, ENCODED_WORDS))
                                                   for at in range(0, len(new), ENCODED_WORDS))])
        self._words = pa.concat_arrays([self._words, new])
        self._last_use = np.append(self._last_use, np.zeros(len(new), np.int64))
        self._calls += 1
        self._last_use[places] = self._calls
        found = self._ids.take(pa.array(places))
        if max(len(self._words), (self._words.nbytes + self._ids.nbytes) // WORD_BYTES) > self.max_words:
            kept = np.sort(np.argsort(self._last_use)[len(self._words) // 2:])
            self._words, self._ids = self._words.take(pa.array(kept)), self._ids.take(pa.array(kept))
            self._last_use = self._last_use[kept]
        return found

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row (uint32) and the number of ids of each text."""
        texts = pc.fill_null(texts, "").cast(pa.large_string())
        named = pc.match_substring_regex(texts, self._special) if self._special else pa.array([False])
        if pc.any(named).as_py():
            return self._encode_with_names(texts, np.flatnonzero(named.to_numpy(zero_copy_only=False)))
        words, firsts = split_words(texts)
        words = words.dictionary_encode()
        found = self._encode_words(words.dictionary).take(words.indices)
        _, after, ids = found.buffers()
        after = np.frombuffer(after, np.int64, len(found) + 1) // 4
        return np.frombuffer(ids or b"", np.uint32, after[-1]), np.diff(after[firsts])

    def _encode_with_names(self, texts: pa.Array, named: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Like :meth:`encode`, for texts of which the ``named`` ones hold names
        of special tokens."""
        ids, sizes, after = [], [], 0
        for k in [*named.tolist(), len(texts)]:
            if k > after:
                found, counts = self.encode(texts.slice(after, k - after))
                ids.append(found), sizes.append(counts)
            if k < len(texts):
                whole = self.tokenizer.encode(texts[k].as_py(), add_special_tokens=False).ids
                ids.append(np.array(whole, np.uint32)), sizes.append(np.array([len(whole)]))
            after = k + 1
        return np.concatenate(ids), np.concatenate(sizes)


def text_slices(batch: pa.RecordBatch, column: str,
                max_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose ``column`` holds about ``max_bytes``
    at most, or one row, so that memory does not follow the batch size."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()
    first, held = 0, 0
    for row, size in enumerate(sizes):
        if row > first and held + size > max_bytes:
            yield batch.slice(first, row - first)
            first, held = row, 0
        held += size
    if batch.num_rows > first:
        yield batch.slice(first)


def ids_crc32(ids: np.ndarray) -> int:
    """CRC-32 of ids written as little-endian unsigned 32-bit integers."""
    return zlib.crc32(np.ascontiguousarray(ids, "<u4").tobytes())


def add_ids_crc32(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the last column, ``ids``, with ``ids_crc32``."""
    for batch in batches:
        lists = batch.column(batch.num_columns - 1)
        values = lists.values.to_numpy(zero_copy_only=False)
        ends = lists.offsets.to_numpy()
        sums = [ids_crc32(values[a:b]) for a, b in zip(ends[:-1], ends[1:])]
        yield pa.RecordBatch.from_arrays(
            batch.columns[:-1] + [pa.array(sums, pa.int64())],
            names=batch.schema.names[:-1] + ["ids_crc32"])


_ENCODERS: dict[str, WordEncoder] = {}


def worker_encoder(path: str) -> WordEncoder:
    """This Python worker's encoder for a file, kept from task to task."""
    if path not in _ENCODERS:
        _ENCODERS[path] = WordEncoder(path)
    return _ENCODERS[path]
