"""Quality classifier: a factorisation machine over words, text structure and metadata.

Every text becomes one sparse vector: its hashed words, a few statistics of its
structure and numeric metadata. The machine gives each entry a weight and a
short factor vector; the product of two factor vectors weighs the two entries'
appearing together. All pairs are summed in linear time, as half the difference
between the square of the sum and the sum of the squares.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperdigest.llm.tables import stage, text_slices
from paperdigest.llm.words import split_words

#: Entries for hashed words; they share half of a vector's length, so that structure counts as much as they do.
WORD_BUCKETS = 1 << 14
WORD_LENGTH = 0.5
#: Kinds of ASCII characters whose shares are part of a text's structure; all others, and those beyond ASCII, follow.
CHARACTER_KINDS = ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t", "\r\n", ".,;:!?'\"()-")


@dataclass
class Vectors:
    """Sparse vectors: entry i adds ``value[i]`` at ``place[i]`` to vector ``owner[i]``."""

    owner: np.ndarray
    place: np.ndarray
    value: np.ndarray
    n: int


def _character_shares(texts: pa.Array) -> np.ndarray:
    """Share of each kind of character, one row per text; a character beyond ASCII counts once."""
    kinds = np.full(256, len(CHARACTER_KINDS), dtype=np.int64)
    for kind, chars in enumerate(CHARACTER_KINDS):
        kinds[list(chars.encode())] = kind
    kinds[0xC0:], kinds[0x80:0xC0] = len(CHARACTER_KINDS) + 1, len(CHARACTER_KINDS) + 2
    width = len(CHARACTER_KINDS) + 3
    sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
    data = np.frombuffer(pc.binary_join(pa.array([texts.to_pylist()], pa.list_(texts.type)), "")[0].as_buffer(), dtype=np.uint8)
    counts = np.bincount(np.repeat(np.arange(len(texts)) * width, sizes) + kinds[data], minlength=len(texts) * width)
    counts = counts.reshape(len(texts), width)[:, :-1]
    return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)


def text_vectors(texts: pa.Array, metadata: list[pa.Array]) -> Vectors:
    """Vectors of some texts; null texts count as empty, null and negative metadata as 0."""
    texts, n = pc.fill_null(texts, ""), len(texts)
    words = split_words(texts, lower_ascii=True)
    buckets = (words.hashes() % np.uint64(WORD_BUCKETS)).astype(np.int64)
    pairs, counts = np.unique(words.text_of() * WORD_BUCKETS + buckets, return_counts=True)
    owner, place = pairs // WORD_BUCKETS, pairs % WORD_BUCKETS
    value = WORD_LENGTH * np.sqrt(counts / np.maximum(words.counts[owner], 1))
    chars, n_words = pc.utf8_length(texts).to_numpy(zero_copy_only=False), np.maximum(words.counts, 1)
    numbers = [
        *_character_shares(texts).T,
        np.bincount(owner, minlength=n) / n_words,
        np.minimum(chars / n_words / 20, 1),
        np.log10(words.counts + 1) / 6,
        *(np.log10(np.maximum(pc.fill_null(m.cast(pa.float64()), 0).to_numpy(zero_copy_only=False), 0) + 1) / 6 for m in metadata),
    ]
    places = np.arange(WORD_BUCKETS, WORD_BUCKETS + len(numbers))
    return Vectors(
        np.concatenate([owner, np.tile(np.arange(n), len(numbers))]),
        np.concatenate([place, np.repeat(places, n)]),
        np.concatenate([value, *numbers]), n,
    )


@dataclass
class FactorisationMachine:
    """``weights[0]`` holds the weight of every entry, the other rows its factors."""

    bias: float
    weights: np.ndarray

    def _sums(self, x: Vectors) -> tuple[np.ndarray, np.ndarray]:
        """Score of every vector before the logistic function, and its sum for each factor."""
        parts = x.value * self.weights[:, x.place]
        sums = np.array([np.bincount(x.owner, p, minlength=x.n) for p in parts])
        squares = np.bincount(x.owner, (parts[1:] ** 2).sum(axis=0), minlength=x.n)
        return self.bias + sums[0] + ((sums[1:] ** 2).sum(axis=0) - squares) / 2, sums[1:]

    def score(self, x: Vectors) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self._sums(x)[0], -50, 50)))

    @classmethod
    def fit(cls, x: Vectors, labels: np.ndarray, factors: int, steps: int, rate: float = 0.05, decay: float = 0.02) -> FactorisationMachine:
        """Minimise the logistic loss, both labels weighing alike, by steps of size ``rate`` along scaled gradients (Adam)."""
        size = int(x.place.max()) + 1
        start = np.random.default_rng(7).normal(0, 0.05, (factors + 1, size))
        machine = cls(0.0, start * (np.arange(factors + 1) > 0)[:, None])
        share = np.where(labels == 1, labels.mean(), 1 - labels.mean())
        mean, spread = np.zeros(start.size + 1), np.zeros(start.size + 1)
        for step in range(1, steps + 1):
            raw, sums = machine._sums(x)
            error = (1 / (1 + np.exp(-np.clip(raw, -50, 50))) - labels) / share / x.n
            pull = error[x.owner] * x.value
            slopes = [np.bincount(x.place, pull, minlength=size)]
            slopes += [np.bincount(x.place, pull * (s[x.owner] - x.value * w[x.place]), minlength=size) for s, w in zip(sums, machine.weights[1:])]
            slope = np.append(np.concatenate(slopes), error.sum())
            mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
            move = rate * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-5)
            machine.weights = machine.weights * (1 - decay) - move[:-1].reshape(start.shape)
            machine.bias -= move[-1]
        return machine


def fit_classifier(
    docs: DataFrame, labels: DataFrame, label_col: str, metadata: tuple[str, ...] = (), max_labelled: int = 5_000,
    factors: int = 4, steps: int = 80, id_col: str = "doc_id", text_col: str = "text",
) -> FactorisationMachine | None:
    """Learn from the documents that ``labels`` marks 0 or 1; None when it does not mark both.

    At most ``max_labelled`` labels are used, chosen by a hash of their id, so
    that the work of fitting does not grow with the corpus.
    """
    marked = labels.filter(F.col(id_col).isNotNull() & F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("_id"), F.col(label_col).cast("double").alias("_label"))
    chosen = stage(marked.orderBy(F.xxhash64("_id"), "_id", "_label").limit(max_labelled), "chosen-labels")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch, text_col):
                x = text_vectors(rows.column(text_col), [rows.column(c) for c in metadata])
                order = np.argsort(x.owner, kind="stable")
                edges = pa.array(np.append(0, np.cumsum(np.bincount(x.owner, minlength=x.n))), pa.int32())
                lists = [pa.ListArray.from_arrays(edges, pa.array(v[order])) for v in (x.place, x.value)]
                yield pa.record_batch([rows.column("_label"), *lists], names=["label", "place", "value"])

    sample = docs.join(F.broadcast(chosen), F.col(id_col) == F.col("_id")).select(text_col, *metadata, "_label")
    found = sample.mapInArrow(run, "label double, place array<long>, value array<double>").toArrow()
    labels_, places = found["label"].to_numpy(), found["place"].combine_chunks()
    if len(np.unique(labels_)) < 2:
        return None
    owner = np.repeat(np.arange(len(places)), places.value_lengths().to_numpy())
    vectors = Vectors(owner, places.flatten().to_numpy(), found["value"].combine_chunks().flatten().to_numpy(), len(places))
    return FactorisationMachine.fit(vectors, labels_, factors, steps)


def score_documents(
    docs: DataFrame, machine: FactorisationMachine | None, metadata: tuple[str, ...] = (), id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """``score`` from 0 to 1 for every row: how likely its label is 1.

    Null texts count as empty; an empty text is scored by its metadata alone.
    Texts are scored whole, however long, and repeated rows each. Without a
    machine every score is 0.5.
    """
    if machine is None:
        return docs.select(id_col, F.lit(0.5).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(machine)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch, text_col):
                scores = shared.value.score(text_vectors(rows.column(text_col), [rows.column(c) for c in metadata]))
                yield pa.record_batch([rows.column(id_col), pa.array(scores)], names=[id_col, "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(*dict.fromkeys([id_col, text_col, *metadata])).mapInArrow(run, f"`{id_col}` {kind}, score double")
