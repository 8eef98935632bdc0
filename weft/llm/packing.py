"""Packing documents into training sequences of a fixed number of tokens.

Each task tokenises its documents in the order they are stored and chooses
where to cut the run of tokens into windows. The cuts minimise padding plus a
penalty for every document they truncate: none at a document's end, a small
one after a sentence, a large one inside a sentence. The best cuts come from
dynamic programming over the allowed positions, with a monotone queue for the
minimum over the last window.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from weft.llm.tokens import ENCODED_BYTES, ids_crc32, text_slices, tokenizer_file, worker_encoder

PIECES = ("doc_id long, start long, length long, doc_tokens long, "
          "sequence_id long, offset long, ids_crc32 long")

#: what a cut costs, in tokens of padding
DOCUMENT_CUT, SENTENCE_CUT, INNER_CUT = 0, 4, 40
#: positions inside a long sentence at which a cut is also allowed
INNER_STEP = 128
#: tokens that are cut into windows at a time
BUFFER_TOKENS = 1 << 19


def best_cuts(positions: np.ndarray, penalties: np.ndarray, window: int) -> list[int]:
    """The cuts, from ``positions`` (ascending, each at most ``window`` after
    the one before, starting from 0), that make windows of at most ``window``
    tokens at the least sum of padding and penalties. The last position is
    always a cut."""
    places, costs = positions.tolist(), penalties.tolist()
    before = [0] * len(places)
    # entries: (cost up to a cut + its position, position, index); the first is the least
    queue = deque([(0, 0, -1)])
    for k, place in enumerate(places):
        while queue[0][1] < place - window:
            queue.popleft()
        least, _, before[k] = queue[0]
        key = least + window + costs[k]  # = cost + padding + penalty, plus this position
        while queue and queue[-1][0] >= key:
            queue.pop()
        queue.append((key, place, k))
    cuts, k = [], len(places) - 1
    while k >= 0:
        cuts.append(places[k])
        k = before[k]
    return cuts[::-1]


def _allowed_cuts(ids: np.ndarray, doc_ends: np.ndarray, sentence_end: np.ndarray):
    """Positions where the run may be cut, and the penalty of each."""
    price = np.full(len(ids) + 1, -1, np.int16)
    price[INNER_STEP::INNER_STEP] = INNER_CUT
    price[1:][sentence_end[ids]] = SENTENCE_CUT
    price[doc_ends[doc_ends <= len(ids)]] = DOCUMENT_CUT
    price[len(ids)] = max(price[len(ids)], 0)
    price[0] = -1
    positions = np.flatnonzero(price >= 0)
    return positions, price[positions]


def powers_of_two(count: int) -> list[int]:
    """Falling powers of two that add up to ``count``."""
    return [1 << bit for bit in reversed(range(count.bit_length())) if count >> bit & 1]


class _Run:
    """The tokens of one task that are not yet in a sequence, and their documents."""

    def __init__(self, window: int, sentence_end: np.ndarray, first_sequence: int, with_ids: bool):
        self.window, self.sentence_end, self.next_sequence = window, sentence_end, first_sequence
        self.with_ids = with_ids
        self.ids = np.empty(0, np.uint32)
        self.docs: list = []          # ids of the documents that have tokens here
        self.starts = np.empty(0, np.int64)   # where each document begins; may be negative
        self.sizes = np.empty(0, np.int64)

    def add(self, docs: list, ids: np.ndarray, sizes: np.ndarray) -> None:
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(sizes) - sizes])
        self.sizes = np.concatenate([self.sizes, sizes])
        self.docs += docs
        self.ids = np.concatenate([self.ids, ids])

    def pack(self, last: bool) -> pa.RecordBatch | None:
        """Cut what is here into sequences. Unless this is the ``last`` call,
        the final two windows stay, to be cut together with what follows. The
        last window of all is cut into powers of two, which need no padding."""
        if not len(self.ids):
            return None
        cuts = best_cuts(*_allowed_cuts(self.ids, self.starts + self.sizes, self.sentence_end),
                         self.window)
        if last:
            before = cuts[-2] if len(cuts) > 1 else 0
            cuts[-1:] = (before + np.cumsum(powers_of_two(cuts[-1] - before))).tolist()
        else:
            cuts = cuts[:-2]
        if not cuts:
            return None
        end = cuts[-1]
        windows = np.array([0, *cuts[:-1]])
        inside = self.starts[(self.starts > 0) & (self.starts < end)]
        piece = np.union1d(windows, inside)
        length = np.diff(np.append(piece, end))
        doc = np.searchsorted(self.starts, piece, "right") - 1
        seq = np.searchsorted(windows, piece, "right") - 1
        ends = np.append(piece, end)
        sums = [ids_crc32(self.ids[a:b]) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
        columns = {
            "doc_id": pa.array([self.docs[d] for d in doc], pa.int64()), "start": pa.array(piece - self.starts[doc]),
            "length": pa.array(length), "doc_tokens": pa.array(self.sizes[doc]),
            "sequence_id": pa.array(self.next_sequence + seq), "offset": pa.array(piece - windows[seq]),
            "ids_crc32": pa.array(sums, pa.int64())}
        if self.with_ids:
            columns["ids"] = pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                                      pa.array(self.ids[:end].view(np.int32)))
        out = pa.RecordBatch.from_pydict(columns)
        self.next_sequence += len(windows)
        keep = self.starts + self.sizes > end
        self.docs = [d for d, k in zip(self.docs, keep) if k]
        self.starts, self.sizes = self.starts[keep] - end, self.sizes[keep]
        self.ids = self.ids[end:]
        return out


def _packer(tokenizer_path: str, window: int, end_id: int, with_ids: bool):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(tokenizer_path)
        vocabulary = encoder.tokenizer.get_vocab()
        sentence_end = np.zeros(max(vocabulary.values()) + 1, bool)
        sentence_end[[i for t, i in vocabulary.items()
                      if t.removesuffix("</w>").endswith((".", "!", "?"))]] = True
        run = _Run(window, sentence_end, TaskContext.get().partitionId() << 33, with_ids)
        for batch in batches:
            for part in text_slices(batch, "text", ENCODED_BYTES):
                ids, sizes = encoder.encode(part.column("text"))
                ids = np.insert(ids, np.cumsum(sizes), end_id)
                run.add(part.column("doc_id").to_pylist(), ids, sizes + 1)
                if len(run.ids) >= BUFFER_TOKENS and (out := run.pack(last=False)):
                    yield out
        if out := run.pack(last=True):
            yield out
    return pack


def pack_documents(docs: DataFrame, tokenizer_path: str, window: int = 2048,
                   end_id: int = 1, with_ids: bool = True) -> DataFrame:
    """Pack ``docs`` (``doc_id``, ``text``) into sequences of at most ``window``
    tokens, keeping the stored order of the documents.

    Each document's tokens are followed by ``end_id``. The result has a row for
    each piece of a document in a sequence: ``start`` is its place in the
    document, ``offset`` its place in the sequence, ``ids_crc32`` the checksum of
    its tokens and, if wanted ``with_ids``, ``ids`` the tokens. Every token is in
    exactly one piece. A NULL text counts as empty and gives the
    end token alone; repeated rows and NULL ids are packed like any other; an
    empty table gives no rows; other columns are ignored.

    Nothing is shuffled: a task packs what it reads, holding
    ``BUFFER_TOKENS`` and one slice of texts at a time. What it has left at the
    end goes into sequences of falling powers of two, so many small tasks cost no
    padding. A repeated task gives the same rows again.
    """
    return (docs.select("doc_id", "text")
            .mapInArrow(_packer(tokenizer_path, window, end_id, with_ids),
                        f"{PIECES}, ids array<int>" if with_ids else PIECES))


def run_packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every piece of the packed ``documents``, its tokens as a checksum."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"), with_ids=False)
