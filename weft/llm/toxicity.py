"""Scoring documents for toxicity with a string-kernel support vector machine.

Two words are alike when they share subsequences of three characters, gaps
allowed (Lodhi et al., 2002), so an insult with other endings, with characters
put in or left out still resembles itself. Words are compared by their letters,
as signs and digits between or in place of letters are the usual disguise. A
word is described by its kernel with a few landmark words (the Nystroem method),
a sentence by the largest values of its words. A linear support vector machine then separates sentences,
and the most toxic sentence of a document gives its score.
"""

from __future__ import annotations

import heapq
import random
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.llm.hashing import text_bytes
from weft.llm.tokens import text_slices

#: labelled documents of each class that the model is fitted on, at most
SAMPLE_DOCUMENTS = 2000
LANDMARKS = 128
#: places of the second and third character after the first, and the weight
#: that a subsequence loses for each character it spans
GAPS = [(a, b) for b in range(2, 5) for a in range(1, b)]
DECAY = 0.7
#: from this score on a document is called toxic
TOXIC_SCORE = 0.7

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: words compared with the landmarks at a time, and rows of kernel values that
#: are looked at together, which bound the memory
WORDS_AT_ONCE = 400_000
ROWS_AT_ONCE = 20_000


def _letters(words: pa.Array) -> pa.Array:
    """The letters of each word, or the whole word if it has too few."""
    letters = pc.replace_substring_regex(words, r"[^\pL\pM]+", "")
    return pc.if_else(pc.greater_equal(pc.binary_length(letters), 3), letters, words)


def _subsequences(data: np.ndarray, starts: np.ndarray, stops: np.ndarray):
    """For each gap pattern: the number of the word, the code of its three
    characters, and the weight."""
    data = _LOWER[data].astype(np.int32)
    word = np.repeat(np.arange(len(starts)), stops - starts)
    place = np.arange(len(word)) + np.repeat(starts - np.cumsum(stops - starts) + (stops - starts), stops - starts)
    room = stops[word] - place
    for a, b in GAPS:
        fits = room > b
        at = place[fits]
        yield word[fits], (data[at] << 16) | (data[at + a] << 8) | data[at + b], DECAY ** (b + 1)


@dataclass
class StringKernelModel:
    """The landmark words, the whitening of their kernel values, the separating
    plane and the scale of the scores."""

    landmarks: list[str]
    plane: np.ndarray = field(default_factory=lambda: np.zeros(0))
    bias: float = 0.0
    slope: float = 1.0
    shift: float = 0.0

    def __post_init__(self):
        data, ends = text_bytes(_letters(pa.array(self.landmarks, pa.string())))
        codes, owners, weights = [], [], []
        for word, code, weight in _subsequences(data, ends[:-1], ends[1:]):
            codes.append(code), owners.append(word), weights.append(np.full(len(code), weight))
        codes, owners, weights = map(np.concatenate, (codes, owners, weights))
        self.known, row = np.unique(codes, return_inverse=True)
        self.values = np.zeros((len(self.known) + 1, len(self.landmarks)), np.float32)
        np.add.at(self.values, (row + 1, owners), weights)
        self.values /= np.maximum(np.sqrt((self.values ** 2).sum(0)), 1e-9)
        kernel = self.values.T @ self.values
        size, axes = np.linalg.eigh(kernel + 1e-3 * np.eye(len(kernel)))
        self.whiten = (axes / np.sqrt(size)) @ axes.T
        self.lookup = None

    def __getstate__(self):
        return self.__dict__ | {"lookup": None}

    def _word_kernels(self, words: pa.Array) -> np.ndarray:
        """A row of kernel values with the landmarks for every word."""
        if self.lookup is None:
            self.lookup = np.zeros(1 << 24, np.int16)
            self.lookup[self.known] = np.arange(1, len(self.known) + 1)
        out = np.zeros((len(words), len(self.landmarks)), np.float32)
        for k in range(0, len(words), ROWS_AT_ONCE):
            part = out[k:k + ROWS_AT_ONCE]
            data, ends = text_bytes(_letters(words.slice(k, ROWS_AT_ONCE)))
            norm = np.zeros(len(part))
            for word, code, weight in _subsequences(data, ends[:-1], ends[1:]):
                norm += np.bincount(word, minlength=len(part)) * weight ** 2
                row = self.lookup[code]
                hit = np.flatnonzero(row)
                if len(hit):  # words are in order, so the hits of a word are neighbours
                    first = np.flatnonzero(np.diff(word[hit], prepend=-1))
                    part[word[hit[first]]] += np.float32(weight) * np.add.reduceat(self.values[row[hit]], first)
            part /= np.sqrt(np.maximum(norm, 1e-9))[:, None].astype(np.float32)
            np.minimum(part, 1, out=part)  # repeated subsequences count more than once
        return out

    def sentences(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """A row for every sentence, the squares of its words' largest kernel
        values, and the number of the text that it is in."""
        split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        words, sizes = split.flatten(), pc.list_value_length(split).to_numpy()
        doc = np.repeat(np.arange(len(texts)), sizes)
        closes = pc.match_substring_regex(words, r"[.!?]$").to_numpy(zero_copy_only=False)
        opens = np.diff(doc, prepend=-1) != 0
        opens[1:] |= closes[:-1]
        sentence = np.cumsum(opens) - 1
        most = np.zeros((int(opens.sum()), len(self.landmarks)), np.float32)
        for start in range(0, len(words), WORDS_AT_ONCE):
            coded = words.slice(start, WORDS_AT_ONCE).dictionary_encode()
            near, place = self._word_kernels(coded.dictionary), coded.indices.to_numpy()
            for k in range(0, len(place), ROWS_AT_ONCE):
                inside = sentence[start + k:start + min(k + ROWS_AT_ONCE, len(place))]
                first = np.flatnonzero(np.diff(inside, prepend=-1))
                part = np.maximum.reduceat(near[place[k:k + ROWS_AT_ONCE]], first)
                most[inside[first]] = np.maximum(most[inside[first]], part)
        # squared, so that one near match outweighs many faint ones
        return most ** 2, doc[opens]

    def margins(self, texts: pa.Array) -> np.ndarray:
        """The largest distance from the plane among each text's sentences."""
        rows, doc = self.sentences(texts)
        out = np.full(len(texts), -np.inf)
        np.maximum.at(out, doc, rows @ (self.whiten @ self.plane) + self.bias)
        return np.where(np.isinf(out), self.bias, out)  # a text without words

    def scores(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.margins(texts) + self.shift, -30, 30)))


def _bare(word: str) -> str:
    return word.lower().strip(".,!?;:\"'()*#$%&|")


def choose_landmarks(texts: list[str], toxic: np.ndarray, count: int = LANDMARKS) -> list[str]:
    """The words that most set toxic texts apart, by the log-likelihood ratio of
    being in them. Words that chance alone would set apart as much are only taken
    if there are no others, as they tell nothing about other texts."""
    seen = [Counter(), Counter()]
    for label in (True, False):  # of clean texts, only words of toxic ones count
        for k in np.flatnonzero(toxic == label):
            words = {_bare(w) for w in texts[k].split()}
            seen[int(label)].update(words if label else words & seen[1].keys())
    share = max(1, int(toxic.sum())) / max(1, len(texts))

    def evidence(word: str) -> float:
        bad, clean = seen[1][word], seen[0][word]
        part = bad / (bad + clean)
        if part <= share:
            return 0.0
        return 2 * (bad * np.log(part / share) + (clean and clean * np.log((1 - part) / (1 - share))))

    found = [w for w in seen[1] if len(w.encode()) >= 3]
    words = heapq.nsmallest(count, found, key=lambda w: (-evidence(w), w))
    chance = 2 * np.log(max(1, len(found)))
    return [w for w in words if evidence(w) > chance] or words


def disguise(word: str, pick: random.Random) -> str:
    """The word with a letter put in, left out, replaced by a sign or swapped
    with the next."""
    k = pick.randrange(1, max(2, len(word) - 1))
    return pick.choice([word[:k] + pick.choice("aeinorst") + word[k:], word[:k] + word[k + 1:],
                        word[:k] + "*" + word[k + 1:], word[:k] + word[k + 1:k + 2] + word[k] + word[k + 2:]])


def _disguised(texts: list[str], toxic: np.ndarray, landmarks: list[str]) -> tuple[list[str], np.ndarray]:
    """Copies of the texts that have landmarks, with these disguised."""
    pick, known, copies, labels = random.Random(0), set(landmarks), [], []
    for text, label in zip(texts, toxic):
        words = text.split()
        if not known.isdisjoint(map(_bare, words)):
            copies.append(" ".join(disguise(w, pick) if _bare(w) in known else w for w in words))
            labels.append(label)
    return copies, np.array(labels, bool)


def _separate(rows: np.ndarray, toxic: np.ndarray, regular: float) -> np.ndarray:
    """The plane of a support vector machine with squared hinge loss, classes
    weighted alike, by Newton steps over the rows inside the margin."""
    rows = np.hstack([rows, np.ones((len(rows), 1))])
    sign = np.where(toxic, 1.0, -1.0)
    weight = np.where(toxic, 0.5 / max(1, toxic.sum()), 0.5 / max(1, (~toxic).sum()))
    plane, ridge = np.zeros(rows.shape[1]), regular * np.eye(rows.shape[1])
    for _ in range(30):
        inside = sign * (rows @ plane) < 1
        part = rows[inside] * weight[inside, None]
        step = np.linalg.solve(part.T @ rows[inside] + ridge, part.T @ sign[inside])
        if np.allclose(step, plane, atol=1e-8):
            break
        plane = step
    return plane


def fit_model(texts: list[str], toxic: np.ndarray, rounds: int = 4, regular: float = 1e-4) -> StringKernelModel:
    """Fit on labelled texts. A toxic text may have clean sentences too, so each
    round trains on the sentence that the last one found most toxic. Copies with
    disguised words teach how much likeness is left to a disguised insult."""
    model = StringKernelModel(choose_landmarks(texts, toxic) or ["none"])
    if toxic.all() or not toxic.any():  # nothing to tell apart, so every text scores the same
        model.plane, model.slope = np.zeros(len(model.landmarks)), 0.0
        model.shift = 0.0 if not len(texts) else 4.0 if toxic.all() else -4.0
        return model
    copies, labels = _disguised(texts, toxic, model.landmarks)
    texts, toxic = texts + copies, np.concatenate([toxic, labels])
    parts, docs, first = [], [], 0
    for part in text_slices(pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], ["text"]), "text", 2 << 20):
        rows, doc = model.sentences(part.column("text"))
        parts.append(rows.astype(np.float16)), docs.append(doc + first)  # all sentences are kept, so in few bytes
        first += len(part)
    doc = np.concatenate(docs)
    starts = np.cumsum([0] + [len(part) for part in parts])
    best = np.concatenate([part.max(1) for part in parts])
    bare = np.setdiff1d(np.arange(len(texts)), doc)  # no words
    for _ in range(rounds):
        order = np.lexsort([-best, doc])
        witness = order[np.flatnonzero(np.diff(doc[order], prepend=-1))]
        rows = np.vstack([part[witness[(witness >= k) & (witness < k + len(part))] - k]
                          for k, part in zip(starts, parts)]).astype(float) @ model.whiten
        plane = _separate(np.vstack([rows, np.zeros((len(bare), rows.shape[1]))]),
                          np.concatenate([toxic[doc[witness]], toxic[bare]]), regular)
        model.plane, model.bias = plane[:-1], float(plane[-1])
        across = (model.whiten @ model.plane).astype(np.float32)
        best = np.concatenate([part.astype(np.float32) @ across for part in parts]) + model.bias
    margins = np.full(len(texts), model.bias)
    margins[doc[np.flatnonzero(np.diff(doc, prepend=-1))]] = -np.inf
    np.maximum.at(margins, doc, best)
    fit = np.zeros(2)
    inputs = np.stack([margins, np.ones(len(margins))], 1)
    for _ in range(50):  # logistic regression of the label on the margin
        chance = 1 / (1 + np.exp(-np.clip(inputs @ fit, -30, 30)))
        slope = inputs.T @ (inputs * (chance * (1 - chance))[:, None]) + 1e-2 * np.eye(2)
        fit = fit + np.linalg.solve(slope, inputs.T @ (toxic - chance) - 1e-2 * fit)
    model.slope, model.shift = float(fit[0]), float(fit[1])
    return model


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_DOCUMENTS) -> tuple[list[str], np.ndarray]:
    """The texts of up to ``rows`` documents of each class, chosen by a hash of
    ``doc_id``. They are chosen from the ids alone, and only then are the texts
    of these few read. Of rows that repeat a ``doc_id``, the smallest text counts;
    documents without a text are left out."""
    known = (labels.select("doc_id", "toxic").where("toxic IN (0, 1)").distinct()
             .join(docs.select("doc_id"), "doc_id", "left_semi"))
    chosen = None
    for label in (0, 1):
        part = known.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
        chosen = part if chosen is None else chosen.unionByName(part)
    found = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
             .groupBy("doc_id", "toxic").agg(F.min("text").alias("text")).where("text IS NOT NULL")
             .orderBy("toxic", "doc_id").collect())
    return [r["text"] for r in found], np.array([r["toxic"] == 1 for r in found], bool)


def score_documents(docs: DataFrame, model: StringKernelModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: more likely toxic) for every row
    of ``docs`` (``doc_id``, ``text``). A NULL text counts as empty and scores as a
    text without any likeness to the landmarks; repeated rows and NULL ids are
    scored like any other; other columns are ignored; an empty table gives no
    rows."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(shared.value.scores(part.column("text")))],
                    names=["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")


def run_toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scores of all documents, from a model that never saw every third one."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = fit_model(*labelled_sample(docs.where(~held_out), labels))
    return (score_documents(docs, model)
            .select("doc_id", held_out.alias("held_out"), "score",
                    (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted")))
