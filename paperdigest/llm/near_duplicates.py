"""Near-duplicate documents by sketches of their word shingles.

A sketch throws all shingles of a text into its coordinates, round after round,
and keeps the smallest value in each; it stops as soon as every coordinate is
filled, after T rounds coordinate by coordinate, so none stays empty. Two texts
agree in a coordinate with the probability of their similarity, with strong
concentration. Texts that agree in a whole band of coordinates are candidates,
and each link is confirmed on the full shingle sets.

With 26 bands of 5 coordinates a pair at similarity 0.85 is missed with a
probability of 2 in 10 million, one at 0.8 with 3 in 100,000.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperdigest.llm.components import components
from paperdigest.llm.repeats import window_hashes
from paperdigest.llm.tables import stage, text_slices
from paperdigest.llm.words import mix, split_words

SHINGLE = 5
BANDS, BAND_WIDTH = 26, 5
COORDINATES = BANDS * BAND_WIDTH
_EMPTY = np.iinfo(np.uint64).max


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text position and hash of every distinct shingle; a text of fewer words is one shingle."""
    words = split_words(texts, lower_ascii=True)
    hashes, owner = words.hashes(), words.text_of()
    found = []
    for size in range(1, SHINGLE + 1):
        keys = window_hashes(hashes, size)
        inside = owner[: len(keys)] == owner[len(owner) - len(keys) :]
        inside &= (words.counts[owner[: len(keys)]] == size) if size < SHINGLE else True
        found.append((owner[: len(keys)][inside], mix(keys[inside] ^ np.uint64(size))))
    owner, keys = (np.concatenate(x) for x in zip(*found))
    first = ~pd.Series(mix(keys ^ mix(owner.astype(np.uint64) + np.uint64(1)))).duplicated().to_numpy()
    return owner[first], keys[first]


def sketch(owner: np.ndarray, keys: np.ndarray, texts: int) -> np.ndarray:
    """One row of COORDINATES values for each text; rows of texts without shingles stay empty."""
    values = np.full(texts * COORDINATES, _EMPTY, dtype=np.uint64)
    for round_ in range(2 * COORDINATES):
        if not len(keys):
            break
        thrown = mix(keys ^ mix(np.uint64(round_ + 1)))
        place = (thrown % np.uint64(COORDINATES)).astype(np.int64) if round_ < COORDINATES else round_ - COORDINATES
        np.minimum.at(values, owner * COORDINATES + place, (np.uint64(round_) << np.uint64(54)) | (mix(thrown) >> np.uint64(10)))
        open_ = (values.reshape(texts, COORDINATES) == _EMPTY).any(axis=1)[owner]
        owner, keys = owner[open_], keys[open_]
    return values.reshape(texts, COORDINATES)


def _sketches(docs: DataFrame, kind: str) -> DataFrame:
    """Set size, checksums of the set and band keys of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch, "_text"):
                owner, keys = shingle_sets(rows.column("_text"))
                n = rows.num_rows
                sizes, sums = np.bincount(owner, minlength=n), np.zeros((2, n), dtype=np.uint64)
                with np.errstate(over="ignore"):
                    np.add.at(sums[0], owner, keys)
                    np.add.at(sums[1], owner, mix(keys ^ np.uint64(0xABCDEF)))
                    bands = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), (n, BANDS))
                    for column in np.moveaxis(sketch(owner, keys, n).reshape(n, BANDS, BAND_WIDTH), 2, 0):
                        bands = mix(bands * np.uint64(31) + column)
                filled = np.where(sizes > 0, BANDS, 0)
                lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(filled)), pa.int32()), pa.array(bands[sizes > 0].ravel().view(np.int64)))
                yield pa.record_batch(
                    [rows.column("_doc"), pa.array(sizes, pa.int64()), *(pa.array(s.view(np.int64)) for s in sums), lists],
                    names=["_doc", "n", "sum_a", "sum_b", "bands"],
                )

    return docs.mapInArrow(run, f"_doc {kind}, n long, sum_a long, sum_b long, bands array<long>")


def _confirm(pairs: DataFrame, texts: DataFrame, percent: int, kind: str) -> DataFrame:
    """Those of the pairs (``a``, ``b``) whose full shingle sets are similar enough."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch, "text_a"):
                sets = [shingle_sets(rows.column(c)) for c in ("text_a", "text_b")]
                a, b = (mix(keys ^ mix(owner.astype(np.uint64) + np.uint64(1))) for owner, keys in sets)
                both = np.bincount(sets[0][0][np.isin(a, b)], minlength=rows.num_rows)
                either = sum(np.bincount(owner, minlength=rows.num_rows) for owner, _ in sets) - both
                linked = pa.array((100 * both >= percent * either) & (both > 0))
                yield rows.select(["a", "b"]).filter(linked)

    right = pairs.join(texts.select(F.col("_doc").alias("b"), F.col("_text").alias("text_b")), "b")
    both = right.join(texts.select(F.col("_doc").alias("a"), F.col("_text").alias("text_a")), "a")
    return both.select("a", "b", "text_a", "text_b").mapInArrow(compare, f"a {kind}, b {kind}")


def _shared_sizes(texts: DataFrame, kind: str) -> DataFrame:
    """How many shingles of each document stand in another one of ``texts`` too."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch, "_text"):
                owner, keys = shingle_sets(rows.column("_text"))
                yield pa.record_batch([rows.column("_doc").take(pa.array(owner)), pa.array(keys.view(np.int64))], names=["_doc", "shingle"])

    holders = texts.mapInArrow(run, f"_doc {kind}, shingle long").groupBy("shingle").agg(F.min("_doc").alias("_doc"), F.max("_doc").alias("last"))
    return holders.filter("_doc = last").groupBy("_doc").agg(F.count("*").alias("own"))


def near_duplicate_groups(docs: DataFrame, percent: int = 85, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Set size and group of every document: ``component_id`` is the smallest id it is linked with over any number of links.

    Two documents are linked when ``100 * shared shingles >= percent * all
    shingles`` of both. Texts without words (null and empty ones) are linked
    with nothing. Rows that share an id count as one document; rows without an
    id stay alone, with a null group.

    Documents with equal sets are joined first, and only one of them goes on. Each
    document is then compared with the smallest candidate it has. Candidates
    that this leaves in different groups are compared too, except those that
    share too few shingles with all others to be linked.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    source = docs.select(F.col(id_col).alias("_doc"), F.col(text_col).alias("_text"))
    sketches = stage(_sketches(source, kind), "sketches")
    filled, same = sketches.filter("n > 0 and _doc is not null"), ["n", "sum_a", "sum_b"]
    first = stage(filled.groupBy(*same).agg(F.min("_doc").alias("first"), F.max("_doc").alias("last")).filter("first < last").drop("last"), "equal-sets")
    copies = stage(filled.select("_doc", *same).join(first, same).select(F.col("first").alias("a"), F.col("_doc").alias("b")).filter("a < b"), "copies")
    single = filled.join(copies.select(F.col("b").alias("_doc")).distinct(), "_doc", "left_anti")

    members = stage(single.select("_doc", "n", F.explode("bands").alias("band")), "band-members")
    buckets = members.groupBy("band").agg(F.min("_doc").alias("pivot"), F.max("_doc").alias("last")).filter("pivot < last").drop("last")
    members = stage(members.join(stage(buckets, "buckets"), "band"), "candidates")
    texts = stage(source.join(members.select("_doc").distinct(), "_doc"), "candidate-texts")
    nearest = members.filter("pivot < _doc").groupBy(F.col("_doc").alias("b")).agg(F.min("pivot").alias("a"))
    links = stage(_confirm(nearest, texts, percent, kind), "links")

    groups = components(links)
    members = members.join(groups.withColumnRenamed("node", "_doc"), "_doc", "left").withColumn("component", F.coalesce("component", "_doc"))
    members = stage(members.drop("pivot"), "grouped-candidates")
    undecided = members.groupBy("band").agg(F.min("component").alias("x"), F.max("component").alias("y")).filter("x < y").select("band")
    members = stage(members.join(stage(undecided, "undecided"), "band"), "undecided-members")
    own = _shared_sizes(texts.join(members.select("_doc").distinct(), "_doc", "left_semi"), kind)
    members = members.join(stage(own, "own-shingles"), "_doc", "left").withColumn("shared", F.col("n") - F.coalesce("own", F.lit(0)))
    members = members.filter(F.col("shared") * 100 >= F.col("n") * percent)
    members = members.groupBy("_doc", "n", "component", "shared").agg(F.collect_set("band").alias("bands"))
    members = stage(members.withColumn("band", F.explode("bands")), "undecided-members")
    left, right = (members.select("band", *(F.col(c).alias(f"{c}_{side}") for c in ("_doc", "n", "component", "shared", "bands"))) for side in "ab")
    most = F.least("shared_a", "shared_b")
    possible = (F.col("_doc_a") < F.col("_doc_b")) & (F.col("component_a") != F.col("component_b")) & (100 * most >= percent * (F.col("n_a") + F.col("n_b") - most))
    once = left["band"] == F.array_min(F.array_intersect("bands_a", "bands_b"))  # a pair counts in its first common band only
    pairs = left.join(right, (left["band"] == right["band"]) & possible & once).select(F.col("_doc_a").alias("a"), F.col("_doc_b").alias("b"))
    more = stage(_confirm(pairs, texts, percent, kind), "more-links")

    groups = components(links.union(more).union(copies))
    sizes = sketches.select(F.col("_doc").alias(id_col), F.col("n").alias("n_shingles"))
    return sizes.join(groups.withColumnRenamed("node", id_col), id_col, "left").select(
        id_col, "n_shingles", F.coalesce("component", id_col).alias("component_id")
    )
