"""Token counts of whole texts by simultaneous merges over ragged arrays.

All distinct pre-tokens of a batch lie in one array of symbols with sequence
boundaries. Every round finds the lowest-ranked adjacent pair of each sequence
and merges all its occurrences at once; a sequence is done when no pair of it
has a rank. The symbols left are the tokens.
"""

from __future__ import annotations

import functools
import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from paperdigest.llm.tables import text_slices
from paperdigest.llm.words import split_words


class PieceCounter:
    """Counts the byte-pair pieces of words for a tokenizer file that drops white space."""

    def __init__(self, path: str, keep: int = 1_000_000):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        self.normalizer, self.splitter = tokenizer.normalizer, tokenizer.pre_tokenizer
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        vocabulary, suffix = model["vocab"], model["end_of_word_suffix"] or ""
        self.special = re.compile("|".join(re.escape(t["content"]) for t in spec["added_tokens"]) or r"(?!)")
        letters = [(ord(t[0]), i, t) for t, i in vocabulary.items() if len(t.removesuffix(suffix)) == 1]
        size = max(c for c, _, _ in letters) + 1
        self.inner, self.final = np.zeros(size, dtype=np.int64), np.zeros(size, dtype=np.int64)
        for char, i, token in letters:
            if len(token) == 1:
                self.inner[char] = i
            if token == chr(char) + suffix:
                self.final[char] = i
        self.base = len(vocabulary)
        pairs = np.array([vocabulary[a] * self.base + vocabulary[b] for a, b in model["merges"]], dtype=np.int64)
        self.merged = np.array([vocabulary[a + b] for a, b in model["merges"]], dtype=np.int64)
        self.rank_of = np.argsort(pairs)
        self.pairs = pairs[self.rank_of]
        self.keep, self.known = keep, {}

    def ranks(self, symbols: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Merge rank of each symbol with its right neighbour; the number of merges where there is none."""
        keys = symbols[:-1] * self.base + symbols[1:]
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        found = (self.pairs[at] == keys) & ~last[:-1]
        return np.append(np.where(found, self.rank_of[at], len(self.pairs)), len(self.pairs))

    def merge(self, pretokens: list[str]) -> np.ndarray:
        """Number of symbols that each (non-empty) pre-token ends with."""
        counts = np.fromiter(map(len, pretokens), dtype=np.int64, count=len(pretokens))
        chars = np.frombuffer("".join(pretokens).encode("utf-32-le"), dtype=np.uint32)
        last = np.zeros(len(chars), dtype=bool)
        last[np.cumsum(counts) - 1] = True
        symbols = np.where(last, self.final[chars], self.inner[chars])
        active = np.arange(len(pretokens))
        none = len(self.pairs)
        while len(active):
            ranks = self.ranks(symbols, last)
            starts = np.concatenate([[0], np.flatnonzero(last)[:-1] + 1])
            lowest = np.minimum.reduceat(ranks, starts)
            open_ = lowest < none
            sizes = np.diff(np.append(starts, len(symbols)))
            counts[active] = sizes
            here = np.repeat(open_, sizes)
            hit = here & (ranks == np.repeat(lowest, sizes))
            position = np.arange(len(hit))
            run_start = np.maximum.accumulate(np.where(hit, -1, position))
            hit &= (position - run_start) % 2 == 1  # in a run such as "aaa" every second pair overlaps the one before
            symbols = np.where(hit, self.merged[np.minimum(ranks, none - 1)], symbols)
            last = last | (hit & np.append(last[1:], False))
            stays = here & ~np.concatenate([[False], hit[:-1]])
            symbols, last, active = symbols[stays], last[stays], active[open_]
        return counts

    def count(self, words: list[str]) -> np.ndarray:
        """Token count of each word, special strings in it as one token."""
        if len(self.known) > self.keep:
            self.known = {}
        new = [w for w in words if w not in self.known]
        owner, pretokens = [], []
        extra = np.zeros(len(new), dtype=np.int64)
        for i, word in enumerate(new):
            parts = [word]
            if self.special.search(word):
                parts = self.special.split(word)
                extra[i] = len(parts) - 1
            for part in parts:
                for piece, _ in self.splitter.pre_tokenize_str(self.normalizer.normalize_str(part)):
                    if piece:
                        owner.append(i)
                        pretokens.append(piece)
        if new:
            codes: dict[str, int] = {}
            at = np.fromiter((codes.setdefault(p, len(codes)) for p in pretokens), dtype=np.int64, count=len(pretokens))
            sizes = self.merge(list(codes))[at] if codes else np.zeros(0)
            total = extra + np.bincount(np.array(owner, dtype=np.int64), weights=sizes, minlength=len(new)).astype(np.int64)
            self.known.update(zip(new, total.tolist()))
        return np.fromiter((self.known[w] for w in words), dtype=np.int64, count=len(words))


@functools.lru_cache(maxsize=2)
def piece_counter(path: str) -> PieceCounter:
    return PieceCounter(path)


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 2048, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """UTF-8 bytes and tokens of every text, and whether it exceeds ``limit`` tokens.

    Begin and end tokens are not counted. A null text counts as empty: no
    bytes, no tokens. Each row gives one row, repeated rows included; other
    columns are not read.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = piece_counter(tokenizer)
        for batch in batches:
            for part in text_slices(batch, text_col):
                texts = part.column(text_col)
                words = split_words(texts)
                sizes = np.concatenate([[0], np.cumsum(counter.count(words.vocabulary.to_pylist())[words.codes])])
                tokens = np.diff(sizes[words.starts])
                yield pa.record_batch(
                    [part.column(id_col), pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64()), pa.array(tokens, pa.int64()), pa.array(tokens > limit)],
                    names=[id_col, "n_bytes", "n_tokens", "over_limit"],
                )

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(count, f"`{id_col}` {kind}, n_bytes long, n_tokens long, over_limit boolean")
