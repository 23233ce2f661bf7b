"""Quality rules: repetition limits, then divergence from what a language normally looks like.

A text's histogram of character classes and its histogram of common words are
compared with the average histograms of each language by the Jensen-Shannon
distance (0 for equal, 1 for disjoint). Menus, symbol noise and shouting lie
far from every language. Histograms of short texts are mostly chance, so the
distances only count from a minimum number of words on, and only for languages
whose common words are known.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperdigest.llm.tables import let, stage, text_slices
from paperdigest.llm.words import mix, split_words

#: Frequent function words of each language.
COMMON_WORDS = {
    "en": "the of and to in a is that for it as was with be by on not he his but at are this have from or had an they which",
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an er so dass sie nach wird bei",
    "fr": "de la le et les des en un du une que est pour qui dans a par plus pas au sur ne se ce il sont avec son aux ou",
    "es": "de la que el en y a los del se las por un para con no una su al lo como más o pero sus le ha me si sin",
}
SYMBOLS = "#*$%&|<>"
#: Character classes: lower-case, upper-case, digits, white space, symbols, other ASCII, all other characters.
CLASSES = 7
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5


def _class_table() -> np.ndarray:
    table = np.full(256, 5, dtype=np.int64)
    for kind, chars in enumerate(("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t\n\v\f\r", SYMBOLS)):
        table[list(chars.encode())] = kind
    table[0xC0:] = 6  # first byte of a character beyond ASCII
    table[0x80:0xC0] = CLASSES  # its other bytes, not counted
    return table


def _character_classes(texts: pa.Array) -> np.ndarray:
    """Counts of each character class, one row per text."""
    sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
    chars = np.frombuffer(b"".join(x.encode() for x in texts.to_pylist()), dtype=np.uint8)
    owner = np.repeat(np.arange(len(texts)) * (CLASSES + 1), sizes)
    counts = np.bincount(owner + _class_table()[chars], minlength=len(texts) * (CLASSES + 1))
    return counts.reshape(len(texts), CLASSES + 1)[:, :CLASSES]


def _repeated_words(codes: np.ndarray, owner: np.ndarray, window: int) -> np.ndarray:
    """For each word: does it lie in a run of ``window`` words that its text holds twice or more?"""
    n = len(codes) - window + 1
    covered = np.zeros(len(codes), dtype=bool)
    if n <= 0:
        return covered
    key = owner[:n].astype(np.uint64)
    for k in range(window):
        key = mix(key * np.uint64(31) + codes[k : k + n].astype(np.uint64) + np.uint64(1))
    inside = owner[:n] == owner[window - 1 :]
    starts = np.flatnonzero(inside)
    starts = starts[pd.Series(key[starts]).duplicated(keep=False).to_numpy()]
    for k in range(window):
        covered[starts + k] = True
    return covered


def _repeated_lines(texts: pa.Array) -> np.ndarray:
    """Lines with a word that equal an earlier line of their text, counted for each text."""
    lines = pc.split_pattern(texts, "\n")
    values, sizes = lines.flatten(), np.diff(lines.offsets.to_numpy())
    owner = np.repeat(np.arange(len(texts)), sizes)
    filled = pc.greater(pc.binary_length(pc.ascii_trim_whitespace(values)), 0).to_numpy(zero_copy_only=False)
    codes = values.dictionary_encode().indices.to_numpy()
    again = pd.DataFrame({"owner": owner[filled], "line": codes[filled]}).duplicated().to_numpy()
    return np.bincount(owner[filled][again], minlength=len(texts))


def text_features(docs: DataFrame, id_col: str, text_col: str, lang_col: str) -> DataFrame:
    """Counts for the rules and both histograms of every text."""
    common = sorted({w for words in COMMON_WORDS.values() for w in words.split()})

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch, text_col):
                texts, n = pc.fill_null(rows.column(text_col), ""), rows.num_rows
                words = split_words(texts)
                owner, total = words.text_of(), lambda x: np.bincount(owner, weights=x, minlength=n).astype(np.int64)
                plain = pc.utf8_lower(pc.utf8_trim(words.vocabulary, ".,;:!?\"'()"))
                known = pc.fill_null(pc.index_in(plain, pa.array(common)), len(common)).to_numpy(zero_copy_only=False)
                bins = np.bincount(owner * (len(common) + 1) + known[words.codes], minlength=n * (len(common) + 1)).reshape(n, -1)
                classes = _character_classes(texts)
                counts = {
                    "n_words": words.counts,
                    "word_chars": total(pc.utf8_length(words.vocabulary).to_numpy(zero_copy_only=False)[words.codes]),
                    "n_symbols": classes[:, 4],
                    "n_dup_lines": _repeated_lines(texts),
                    "n_repeat_words": total(_repeated_words(words.codes, owner, REPEAT_WINDOW)),
                }
                lists = [pa.FixedSizeListArray.from_arrays(pa.array(x.ravel(), pa.int64()), x.shape[1]).cast(pa.list_(pa.int64())) for x in (classes, bins)]
                yield pa.record_batch(
                    [rows.column(id_col), rows.column(lang_col), *(pa.array(x, pa.int64()) for x in counts.values()), *lists],
                    names=[id_col, lang_col, *counts, "char_counts", "common_counts"],
                )

    kinds = [f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in (id_col, lang_col)]
    longs = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    schema = ", ".join([*kinds, *(f"{c} long" for c in longs), "char_counts array<long>", "common_counts array<long>"])
    return docs.select(id_col, text_col, lang_col).mapInArrow(measure, schema)


def language_references(features: DataFrame, lang_col: str, min_words: int) -> dict[str, np.ndarray]:
    """Average share of every histogram bin for each known language, over all its usable texts."""
    found = {}
    usable = features.filter((F.col("n_words") >= min_words) & ~F.col("base_failed") & F.col(lang_col).isin(list(COMMON_WORDS)))
    for name in ("char_counts", "common_counts"):
        total = F.aggregate(name, F.lit(0).cast("long"), lambda a, b: a + b)
        shares = let(total, lambda n: F.transform(name, lambda x: x / n))
        bins = usable.select(lang_col, F.posexplode(shares).alias("bin", "share"))
        rows = bins.groupBy(lang_col, "bin").agg(F.avg("share").alias("share")).orderBy(lang_col, "bin").collect()
        languages = sorted({r[lang_col] for r in rows})
        found[name] = np.array([[r["share"] for r in rows if r[lang_col] == lang] for lang in languages])
    return found


def js_distance(shares: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance with base-2 logarithms of each row of ``shares`` to one reference."""
    middle = (shares + reference) / 2

    def to_middle(p: np.ndarray) -> np.ndarray:
        with np.errstate(divide="ignore", invalid="ignore"):
            return np.where(p > 0, p * np.log2(p / middle), 0).sum(axis=1)

    return np.sqrt(np.clip((to_middle(shares) + to_middle(np.broadcast_to(reference, shares.shape))) / 2, 0, 1))


def judge_quality(
    docs: DataFrame, max_char_distance: float = 0.2, max_word_distance: float = 0.35, min_words: int = 50,
    id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
) -> DataFrame:
    """Counts, distances and verdict for every text.

    ``base_failed``: fewer than 10 words, or over 20% of the words in 5-word
    runs that repeat. ``kept``: the base rules hold and the text is shorter than
    ``min_words``, in a language without common words here, or near enough to
    some language in both histograms. The distances are null where they do not
    count and when no text can serve as a reference. A null text has no words
    and fails; a text of null language is compared, but is no reference.
    Repeated rows are judged each.
    """
    repeats = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    features = stage(
        text_features(docs, id_col, text_col, lang_col).withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | repeats), "text-features"
    )
    references = language_references(features, lang_col, min_words)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = pc.is_in(batch.column(lang_col), pa.array([*COMMON_WORDS, None], batch.column(lang_col).type))
            compared = pc.and_(known, pc.greater_equal(batch.column("n_words"), min_words)).to_numpy(zero_copy_only=False)
            kept = ~batch.column("base_failed").to_numpy(zero_copy_only=False)
            for name, limit, out in (("char_counts", max_char_distance, "char_distance"), ("common_counts", max_word_distance, "word_distance")):
                nearest = np.full(batch.num_rows, np.nan)
                if len(references[name]) and batch.num_rows:
                    counts = batch.column(name).flatten().to_numpy().reshape(batch.num_rows, -1)
                    shares = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
                    nearest = np.where(compared, np.min([js_distance(shares, r) for r in references[name]], axis=0), np.nan)
                kept &= ~(nearest > limit)
                batch = batch.append_column(out, pa.array(nearest, from_pandas=True))
            yield batch.append_column("kept", pa.array(kept)).drop_columns([lang_col, "char_counts", "common_counts"])

    schema = f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, char_distance double, word_distance double, kept boolean"
    return features.mapInArrow(compare, schema)
