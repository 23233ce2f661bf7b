"""Long passages that stand in more than one document, found by recompression.

Rounds of renaming shorten every text: first runs of an equal word get one
name, then neighbouring symbols are paired. A name is a hash of what it stands
for, and whether two neighbours are paired depends on those two alone, so all
tasks name equal passages alike, except near a passage's ends. Symbols that
occur in several documents reveal where a long repeat can be; only there the
windows of words are compared one by one.

How far a difference outside a window reaches into it is bounded: by 2 words in
the run round (runs of up to 3 words are named), then by one symbol in each
pairing round (of up to 3 and 4 words), 9 words in all on each side. The 32 words
between hold one complete symbol (up to 8 words) for every stretch of 24 places.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperdigest.llm.tables import stage, text_slices
from paperdigest.llm.words import Words, mix, split_words

WINDOW = 50
LONGEST_RUN = 3
PAIR_LIMITS = (4, 8)
#: One symbol is published for every stretch of so many words, with the words that follow its start.
STRETCH = 24
PUBLISHED_WORDS = 16
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` word hashes, from one pass over running sums."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    with np.errstate(over="ignore"):
        powers = np.cumprod(np.full(len(hashes), _BASE, dtype=np.uint64))
        sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(hashes * powers, dtype=np.uint64)])
        back = np.cumprod(np.full(n, _INVERSE, dtype=np.uint64))
        return mix((sums[size:] - sums[:n]) * back)


def recompress(names: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names and start positions of the symbols left after the rounds; no symbol spans two texts."""
    at, size = np.arange(len(names)), np.ones(len(names), dtype=np.int64)
    if len(names) < 2:
        return names, at
    opens = np.append(True, (names[1:] != names[:-1]) | (owner[1:] != owner[:-1]))
    first = np.flatnonzero(opens)
    length = np.diff(np.append(first, len(names)))
    short = np.repeat(length <= LONGEST_RUN, length)
    keep = opens | ~short
    with np.errstate(over="ignore"):
        named = np.where(short, mix(names + np.repeat(length, length).astype(np.uint64)), mix(names + np.uint64(1)))
    names, at, size = named[keep], at[keep], np.where(short, np.repeat(length, length), 1)[keep]
    for limit in PAIR_LIMITS:
        side = mix(names ^ np.uint64(limit)) >> np.uint64(63)
        joins = (side[:-1] == 0) & (side[1:] == 1) & (size[:-1] + size[1:] <= limit) & (owner[at[:-1]] == owner[at[1:]])
        joins = np.append(joins, False)
        follows = np.roll(joins, 1)
        with np.errstate(over="ignore"):
            pair = mix(names * np.uint64(_BASE) + np.roll(names, -1))
        names, size = np.where(joins, pair, names), np.where(joins, size + np.roll(size, -1), size)
        names, at, size = names[~follows], at[~follows], size[~follows]
    return names, at


def published_symbols(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Start position and name of the symbols that represent their stretch of text."""
    hashes, owner = words.hashes(), words.text_of()
    n = len(hashes) - STRETCH + 1
    if n <= 0:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
    names, at = recompress(hashes, owner)
    bits = np.uint64(max(len(hashes).bit_length(), 1))
    rank = np.full(len(hashes), np.iinfo(np.uint64).max, dtype=np.uint64)
    rank[at] = ((mix(names) >> bits) << bits) | at.astype(np.uint64)
    lowest = rank
    for step in (1, 2, 4, 8):
        lowest = np.minimum(lowest[:-step], lowest[step:])
    lowest = np.minimum(lowest[: n], lowest[STRETCH - 16 :][: n])
    inside = owner[:n] == owner[STRETCH - 1 :]
    chosen = np.unique(lowest[inside] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    chosen = chosen[chosen + PUBLISHED_WORDS <= len(hashes)]
    chosen = chosen[owner[chosen] == owner[chosen + PUBLISHED_WORDS - 1]]
    return chosen, window_hashes(hashes, PUBLISHED_WORDS)[chosen]


def find_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Documents with words that an earlier document's windows cover: id, text and ``spans``.

    ``spans`` lists the ranges of words (first and one past the last, from 0)
    covered by runs of WINDOW words that also stand in a document with a smaller
    id. Documents without such words give no row. Null ids and texts have no
    spans; rows that share an id count as one document, each with the spans of all.
    Windows are told apart by 64-bit hashes.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def publish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch, text_col):
                words = split_words(rows.column(text_col))
                at, names = published_symbols(words)
                ids = rows.column(id_col).take(pa.array(words.text_of()[at]))
                yield pa.record_batch([ids, pa.array(names.view(np.int64))], names=["_doc", "symbol"])

    texts = docs.select(id_col, text_col).filter(F.col(id_col).isNotNull())
    symbols = stage(texts.mapInArrow(publish, f"_doc {kind}, symbol long"), "symbols")
    shared = symbols.groupBy("symbol").agg(F.min("_doc").alias("a"), F.max("_doc").alias("b")).filter("a < b").select("symbol")
    by_doc = symbols.join(stage(shared, "shared-symbols"), "symbol").groupBy("_doc").agg(F.collect_set("symbol").alias("symbols"))
    suspects = stage(texts.join(by_doc, F.col(id_col) == F.col("_doc")).drop("_doc"), "suspects")

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch, text_col):
                words = split_words(rows.column(text_col))
                owner, (at, names) = words.text_of(), published_symbols(words)
                lists = rows.column("symbols")
                known = np.repeat(np.arange(rows.num_rows), np.diff(lists.offsets.to_numpy()))
                pairs = lambda texts, names: mix(names ^ mix(texts.astype(np.uint64)))
                at = at[np.isin(pairs(owner[at], names), pairs(known, lists.flatten().to_numpy().view(np.uint64)))]
                keys = window_hashes(words.hashes(), WINDOW)
                # A window is a candidate when a shared symbol with its words lies inside it.
                marks = np.zeros(len(owner) + 1, dtype=np.int64)
                np.add.at(marks, np.maximum(at - (WINDOW - PUBLISHED_WORDS), 0), 1)
                np.add.at(marks, at + 1, -1)
                start = np.flatnonzero((np.cumsum(marks)[: len(keys)] > 0) & (owner[: len(keys)] == owner[len(owner) - len(keys) :]))
                yield pa.record_batch(
                    [rows.column(id_col).take(pa.array(owner[start])), pa.array(keys[start].view(np.int64)), pa.array((start - words.starts[owner[start]]).astype(np.int32))],
                    names=["_doc", "key", "start"],
                )

    found = stage(suspects.mapInArrow(windows, f"_doc {kind}, key long, start int"), "windows")
    owners = found.groupBy("key").agg(F.min("_doc").alias("first"), F.max("_doc").alias("last")).filter("first < last").select("key", "first")
    repeated = found.join(stage(owners, "window-owners"), "key").filter("first < _doc")
    starts = repeated.groupBy("_doc").agg(F.collect_set("start").alias("starts"))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spans = pa.list_(pa.struct([("first", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            merged = []
            for row in range(batch.num_rows):
                s = np.sort(batch.column("starts")[row].values.to_numpy())
                gaps = np.flatnonzero(np.diff(s) > WINDOW)
                firsts, lasts = s[np.append(0, gaps + 1)], s[np.append(gaps, len(s) - 1)] + WINDOW
                merged.append([{"first": a, "end": b} for a, b in zip(firsts.tolist(), lasts.tolist())])
            yield pa.record_batch([batch.column("_doc"), pa.array(merged, spans)], names=["_doc", "spans"])

    spans = stage(starts.mapInArrow(merge, f"_doc {kind}, spans array<struct<first:int,end:int>>"), "spans")
    return suspects.drop("symbols").join(spans, F.col(id_col) == F.col("_doc")).drop("_doc")


def digest_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Word count and SHA-256 of the words joined by spaces, without the words in ``spans`` if there is such a column."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch, text_col):
                counts, removed, sums = [], [], []
                spans = rows.column("spans").to_pylist() if "spans" in rows.schema.names else [[]] * rows.num_rows
                for text, cuts in zip(rows.column(text_col).to_pylist(), spans):
                    words = (text or "").encode().split()
                    counts.append(len(words))
                    for cut in reversed(cuts):
                        del words[cut["first"] : cut["end"]]
                    removed.append(counts[-1] - len(words))
                    sums.append(hashlib.sha256(b" ".join(words)).hexdigest())
                yield pa.record_batch(
                    [rows.column(id_col), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(sums, pa.string())],
                    names=[id_col, "n_words", "n_removed", "kept_sha256"],
                )

    columns = [id_col, text_col, *({"spans"} & set(docs.columns))]
    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(*columns).mapInArrow(digest, f"`{id_col}` {kind}, n_words long, n_removed long, kept_sha256 string")
