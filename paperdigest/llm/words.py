"""Vectorised word splitting for Arrow batches of texts.

A word is a run of characters other than the six ASCII white space characters
(space, tab, line feed, vertical tab, form feed, carriage return).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc


@dataclass
class Words:
    """The words of some texts: word i of text t is ``vocabulary[codes[starts[t] + i]]``."""

    codes: np.ndarray
    starts: np.ndarray
    vocabulary: pa.Array

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.starts)

    def text_of(self) -> np.ndarray:
        """Position of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.starts) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        """One 64-bit hash per word occurrence; equal words have equal hashes in every task."""
        if not len(self.vocabulary):
            return np.zeros(0, dtype=np.uint64)
        distinct = self.vocabulary.to_numpy(zero_copy_only=False)
        return pd.util.hash_array(distinct, categorize=False)[self.codes]


def split_words(texts: pa.Array, lower_ascii: bool = False) -> Words:
    """Words of every text, null as an empty text; ``lower_ascii`` lower-cases A-Z first."""
    texts = pc.fill_null(texts, "")
    return words_of_lists(pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower_ascii else texts))


def words_of_lists(lists: pa.ListArray) -> Words:
    """The non-empty strings of every list."""
    values = lists.flatten()
    filled = pc.greater(pc.binary_length(values), 0)
    before = np.concatenate([[0], np.cumsum(filled.to_numpy(zero_copy_only=False), dtype=np.int64)])
    encoded = values.filter(filled).dictionary_encode()
    return Words(encoded.indices.to_numpy(), before[lists.offsets.to_numpy()], encoded.dictionary)


def mix(values: np.ndarray) -> np.ndarray:
    """A bijective 64-bit mixing step, so that sums of mixed values do not cancel or collide."""
    with np.errstate(over="ignore"):
        values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return values ^ (values >> np.uint64(31))
