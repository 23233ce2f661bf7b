"""Spelling variants: words of a corpus that differ by one character, grouped under their usual form.

The vocabulary is held as a minimised acceptor, and composed with a transducer
that makes one edit and then with the acceptor again. What the composition
accepts are the pairs of words one edit apart. Such a pair agrees in the first
half of its characters or, read backwards, in the other half, so the words are
dealt out by these halves: a task enumerates the pairs that start from its own
shared halves, forwards and backwards.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paperdigest.llm.tables import ranges, stage

#: Words that one task holds in its acceptors, about; each word stands in up to four places.
WORDS_PER_TASK = 200_000
_SYMBOLS = 1 << 21  # more than there are code points


def text_words(text: Column) -> Column:
    """The maximal runs of Latin letters in a text, A-Z lower-cased; none for null."""
    plain = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(plain, F.lit("[a-zÀ-ÿ]+"), 0)


class Layer:
    """The transitions of an acceptor's states at one depth, by state and symbol.

    ``skipped`` counts the words that a state accepts through its smaller
    symbols. Added up along a path, it gives the place of the path's first word
    in the sorted vocabulary.
    """

    def __init__(self, origin: np.ndarray, symbol: np.ndarray, target: np.ndarray, skipped: np.ndarray):
        order = np.argsort(origin * _SYMBOLS + symbol)
        self.keys = (origin * _SYMBOLS + symbol)[order]
        self.symbol, self.target, self.skipped = symbol[order], target[order], skipped[order]
        self.degree = np.bincount(origin)
        self.first = np.cumsum(self.degree) - self.degree

    def leaving(self, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All transitions of some states: position in ``states`` and number of the transition."""
        owner, position = ranges(self.degree[states])
        return owner, self.first[states][owner] + position

    def find(self, states: np.ndarray, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The transition of each state by a symbol, and whether there is one."""
        keys = states * _SYMBOLS + symbols
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return at, self.keys[at] == keys


def minimised_acceptor(words: np.ndarray, start: int) -> tuple[list[Layer], list[np.ndarray], np.ndarray, np.ndarray]:
    """Acceptor of sorted, distinct ``words``, one row of symbols each, from depth ``start`` on.

    States that accept the same endings are one state. Returned are the layers,
    the number of words that each state accepts, and for every distinct
    beginning of ``start`` symbols its state and its first word.
    """
    n, width = words.shape
    differs = np.ones((n, width), dtype=bool)
    differs[1:] = words[1:] != words[:-1]
    common = np.where(differs.any(axis=1), differs.argmax(axis=1), width)
    common[0] = -1
    layers, sizes = [None] * width, [None] * width + [np.ones(1, dtype=np.int64)]
    child, states = np.arange(n), np.zeros(n, dtype=np.int64)
    for depth in range(width - 1, start - 1, -1):
        node = np.flatnonzero(common < depth)
        parent = np.searchsorted(node, child, side="right") - 1
        symbol = words[child, depth].astype(np.int64)
        move = np.unique(symbol * (states.max() + 1) + states, return_inverse=True)[1]
        owner, position = ranges(np.bincount(parent))
        kind, kinds = np.zeros(len(node), dtype=np.int64), 1
        for k in range(position.max() + 1):  # nodes with the same first k transitions are of one kind
            here = np.flatnonzero(position == k)
            seen, again = np.unique(kind[owner[here]] * len(child) + move[here], return_inverse=True)
            kind[owner[here]] = kinds + again
            kinds += len(seen)
        _, shown, merged = np.unique(kind, return_index=True, return_inverse=True)
        kept = shown[merged[parent]] == parent
        layers[depth] = Layer(merged[parent[kept]], symbol[kept], states[kept], (child - node[parent])[kept])
        sizes[depth] = np.diff(np.append(node, n))[shown]
        child, states = node, merged
    return layers, sizes, states, child


def _advance(pairs: np.ndarray, left: Layer, right: Layer) -> np.ndarray:
    """Move both sides of the pairs (state, word, state, word) by every symbol that they share."""
    owner, a = left.leaving(pairs[0])
    b, found = right.find(pairs[2][owner], left.symbol[a])
    owner, a, b = owner[found], a[found], b[found]
    return np.array([left.target[a], pairs[1][owner] + left.skipped[a], right.target[b], pairs[3][owner] + right.skipped[b]])


def one_edit_pairs(words: np.ndarray, start: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs of ``words`` that share ``start`` symbols and differ by one edit after them.

    Words are rows of code points, sorted and distinct; the shorter ones, by one
    character, end in a 0. A pair can be found twice, where a character was
    inserted into a run of its like.
    """
    width = words.shape[1]
    layers, sizes, state, word = minimised_acceptor(words, start)
    replaced = inserted = np.zeros((4, 0), dtype=np.int64)
    found = []
    for depth in range(start, width):
        layer = layers[depth]
        owner, edge = layer.leaving(state)
        target, place = layer.target[edge], word[owner] + layer.skipped[edge]
        real = np.flatnonzero(layer.symbol[edge] > 0)
        inserted = np.hstack([inserted, [state[owner[real]], word[owner[real]], target[real], place[real]]])
        siblings = np.bincount(owner[real], minlength=len(state))
        first, second = ranges(ranges(siblings)[1])
        second += (np.cumsum(siblings) - siblings)[owner[real]][first]
        first, second = real[first], real[second]
        replaced = np.hstack([_advance(replaced, layer, layer), [target[first], place[first], target[second], place[second]]])
        same = replaced[0] == replaced[2]  # from one state on, all endings fit
        owner_, offset = ranges(sizes[depth + 1][replaced[0][same]])
        found.append(replaced[1::2, same][:, owner_] + offset)
        replaced = replaced[:, ~same]
        if depth + 1 < width:
            inserted = _advance(inserted, layer, layers[depth + 1])
        else:
            found.append(inserted[1::2, layer.find(inserted[0], np.int64(0))[1]])
        state, word = target, place
    return tuple(np.hstack(found))


def _code_points(words: pa.Array, width: int) -> np.ndarray:
    """One row of code points for each word, filled up with 0."""
    sizes = pc.utf8_length(words).to_numpy(zero_copy_only=False)
    rows = np.zeros((len(words), width), dtype=np.uint32)
    rows[ranges(sizes)] = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), dtype=np.uint32)
    return rows


def near_words(vocabulary: DataFrame, min_chars: int) -> DataFrame:
    """``word``, ``n``, ``near``, ``near_n`` for all words (of ``min_chars`` and more) one edit apart, in both directions.

    A pair can come more than once. Words meet by the shorter one's length and
    half of its characters, so that no group grows with frequent beginnings alone.
    """
    size = F.length("word")
    bases = F.filter(F.array(size, size - 1), lambda base: base >= min_chars)
    sides = vocabulary.select("word", "n", F.explode(bases).alias("base")).select("*", F.explode(F.array(F.lit(False), F.lit(True))).alias("backward"))
    half = F.expr("base div 2").cast("int")
    placed = sides.withColumns({
        "word": F.when(F.col("backward"), F.reverse("word")).otherwise(F.col("word")),
        "shared": F.when(F.col("backward"), F.col("base") - half).otherwise(half),
    })
    tasks = max(4 * vocabulary.count() // WORDS_PER_TASK, vocabulary.sparkSession.sparkContext.defaultParallelism)
    dealt = placed.repartition(tasks, "backward", "base", F.expr("left(word, shared)")).sortWithinPartitions("backward", "base", "word")

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if held is None or not held.num_rows:
            return
        held = held.combine_chunks()
        kinds = held["base"].to_numpy() * 2 + held["backward"].to_numpy()
        edges = np.flatnonzero(np.diff(kinds, prepend=-1, append=-1))
        for at, end in zip(edges, edges[1:]):
            rows = held.slice(at, end - at)
            base, start, words = rows["base"][0].as_py(), rows["shared"][0].as_py(), rows["word"].combine_chunks()
            begins = pc.utf8_slice_codeunits(words, 0, start).dictionary_encode().indices.to_numpy()
            several = np.bincount(begins)[begins] > 1
            if not several.any():
                continue
            words, n = words.filter(pa.array(several)), rows["n"].to_numpy()[several]
            a, b = one_edit_pairs(_code_points(words, base + 1), start)
            words = pc.utf8_reverse(words) if rows["backward"][0].as_py() else words
            for x, y in ((a, b), (b, a)):
                yield pa.record_batch([words.take(pa.array(x)), pa.array(n[x]), words.take(pa.array(y)), pa.array(n[y])], names=["word", "n", "near", "near_n"])

    return dealt.select("word", "n", "base", "backward", "shared").mapInArrow(pairs, "word string, n long, near string, near_n long")


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``: follow ``form`` from word to word to the last.

    Every step leads to a more frequent word, so there are no circles, and each
    round doubles the number of steps taken.
    """
    roots = stage(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = stage(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if step.filter("moved").isEmpty():
            return step.select("word", "root")
        roots = step.drop("moved")


def spelling_variants(words: DataFrame, word_col: str = "word", min_chars: int = 7, min_count: int = 2, dominance: int = 10) -> DataFrame:
    """Group the words of ``words``, one row for each occurrence, under their usual spelling.

    Counted are words of at least ``min_chars`` characters and ``min_count``
    occurrences; null is no word. ``n_near`` is the number of other words one
    inserted, deleted or replaced character away. ``form`` is the most frequent
    of them (ties: the first in code-point order) if it is at least
    ``dominance`` times as frequent as the word, and ``root`` the last word that
    forms of forms lead to, or the word itself.
    """
    counted = words.select(F.col(word_col).alias("word")).filter(F.length("word") >= min_chars).groupBy("word").agg(F.count("*").alias("n"))
    vocabulary = stage(counted.filter(F.col("n") >= min_count), "vocabulary")
    near = near_words(vocabulary, min_chars).groupBy("word", "n").agg(
        F.size(F.collect_set("near")).cast("long").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word"))).alias("best")
    )
    usual = -F.col("best.n") >= dominance * F.col("n")
    near = stage(near.select("word", "n_near", F.when(usual, F.col("best.word")).alias("form"), F.when(usual, -F.col("best.n")).alias("form_n")), "near-words")
    found = vocabulary.join(near, "word", "left").join(_roots(near.filter("form is not null")), "word", "left")
    return found.select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n")
