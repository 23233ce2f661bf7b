"""Token ids of whole texts, each distinct word encoded once.

The ``tokenizers`` library splits a text at white space before it merges
symbols, so the ids of a text are the ids of its words one after another.
Corpus texts repeat their words, which makes this several times faster than
encoding each text. Punctuation at a word's end is a piece of its own for such
tokenizers, so it is cut off first and more words are alike. Texts in which a
word's ids could depend on its neighbours are encoded whole.
"""

from __future__ import annotations

import functools
import os
import re
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from paperdigest.llm.tables import ranges
from paperdigest.llm.words import Words, split_words, words_of_lists

_CUT = "\x00"
#: Letters that some combining marks turn into one character only in lower case.
_MIXED_CASE = r"[hjtwy][\x{300}-\x{36F}]"
#: Marks cut off a word's end; an apostrophe is not among them because it can start a contraction.
_END_MARKS = ".,;:!?*$%#&"
#: Words handed to the library in one call; its result objects are far larger than the ids taken from them.
_WORDS_PER_CALL = 10_000
#: White space beyond ASCII next to ASCII white space: the tokenizer takes both as one run.
_MIXED_SPACE = r"[\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}][ \t-\r]"
#: Latin letters, which the tokenizers take as one piece however they are joined.
_LETTERS = [chr(c) for c in (*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0xC0, 0x100)) if chr(c).isalpha()]


def _byte_characters() -> dict[int, int]:
    """The characters in which byte-level vocabularies write the 256 bytes: printable ones stand for themselves."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = (b for b in range(0x100) if b not in printable)
    return {b: 0x100 + i for i, b in enumerate(others)}


class WordEncoder:
    """Encodes texts with the tokenizer in ``path``; keeps the ids of about ``keep`` words between calls."""

    def __init__(self, path: str, keep: int = 800_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.drops_space = not self._ids(" ")
        self.lowers = self._ids("A") == self._ids("a")
        pieces = self.tokenizer.pre_tokenizer.pre_tokenize_str("ab" + _END_MARKS)
        self.cuts_marks = [end for _, (_, end) in pieces] == [2, 2 + len(_END_MARKS)]
        special = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.entangled = "|".join([*special, _CUT, _MIXED_SPACE, *([_MIXED_CASE] if self.lowers else [])])
        self.model, self.characters, normal = self.tokenizer.model, _byte_characters(), self.tokenizer.normalizer
        letters = "".join(c for c in _LETTERS if normal is None or normal.normalize_str(c) == c)
        self.space = chr(self.characters[ord(" ")])
        self.is_plain = re.compile(rf" ?[{letters}]+").fullmatch
        self.keep = keep
        self.codes: dict[str, int] = {"": 0}
        self.ids, self.ends = np.zeros(0, dtype=np.uint32), np.zeros(2, dtype=np.int64)

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _forget(self, pieces: list[str]) -> None:
        """Forget all words but those among ``pieces`` that were met before: they are the frequent ones."""
        again = [p for p in dict.fromkeys(pieces) if p and p in self.codes]
        places = np.fromiter(map(self.codes.__getitem__, again), dtype=np.int64, count=len(again))
        starts, sizes = self.ends[places], self.ends[places + 1] - self.ends[places]
        owner, position = ranges(sizes)
        self.ids, self.ends = self.ids[starts[owner] + position], np.concatenate([[0, 0], np.cumsum(sizes)])
        self.codes = {"": 0} | dict(zip(again, range(1, len(again) + 1)))

    def _pieces(self, words: list[str]) -> list[str]:
        """Each word as two pieces: what stands before the marks at its end, and those marks or nothing."""
        pieces = []
        for word in words:
            head = word.rstrip(_END_MARKS) if self.cuts_marks else word
            if len(head) == len(word) or not head[-1:].isalpha():
                head = word
            pieces += (head, word[len(head) :])
        return pieces

    def _plain_ids(self, word: str) -> list[int]:
        """Ids of a word of letters alone: it is one piece, so the library's merges can start at once."""
        written = word.replace(" ", self.space) if word.isascii() else word.encode().decode("latin-1").translate(self.characters)
        return [t.id for t in self.model.tokenize(written)]

    def _learn(self, words: list[str]) -> None:
        plain = list(map(self.is_plain, words))
        others = iter(self.tokenizer.encode_batch_fast([w for w, p in zip(words, plain) if not p], add_special_tokens=False))
        encoded = [self._plain_ids(w) if p else next(others).ids for w, p in zip(words, plain)]
        self.codes.update(zip(words, range(len(self.codes), len(self.codes) + len(words))))
        sizes = np.fromiter(map(len, encoded), dtype=np.int64, count=len(encoded))
        flat = np.fromiter(chain.from_iterable(encoded), dtype=np.uint32, count=int(sizes.sum()))
        self.ids = np.concatenate([self.ids, flat])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(sizes)])

    def _split(self, texts: pa.Array) -> Words:
        """Words; where the tokenizer keeps white space, each with the white space before it."""
        if self.drops_space:
            return split_words(texts)
        return words_of_lists(pc.split_pattern(pc.replace_substring_regex(texts, r"[ \t-\r]+", _CUT + r"\0"), _CUT))

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Ids of every text as unsigned 32-bit integers; null counts as the empty text."""
        texts = pc.fill_null(texts, "")
        folded = pc.ascii_lower(texts) if self.lowers else texts
        whole = pc.match_substring_regex(folded, self.entangled)
        words = self._split(pc.if_else(whole, "", folded))
        pieces = self._pieces(words.vocabulary.to_pylist())
        if len(self.codes) > self.keep:
            self._forget(pieces)
        new = list({p for p in pieces if p not in self.codes})
        for at in range(0, len(new), _WORDS_PER_CALL):
            self._learn(new[at : at + _WORDS_PER_CALL])
        known = np.fromiter(map(self.codes.__getitem__, pieces), dtype=np.int64, count=len(pieces))
        codes = known.reshape(-1, 2)[words.codes].ravel()
        starts, lengths = self.ends[codes], self.ends[codes + 1] - self.ends[codes]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        narrow = np.int32 if max(ends[-1], len(self.ids)) < 1 << 31 else np.int64
        places = np.repeat((starts - ends[:-1]).astype(narrow), lengths)
        places += np.arange(ends[-1], dtype=narrow)
        flat = self.ids[places]
        cuts = ends[2 * words.starts]
        found = [flat[a:b] for a, b in zip(cuts, cuts[1:])]
        for i in np.flatnonzero(whole.to_numpy(zero_copy_only=False)):
            found[i] = np.array(self._ids(texts[i].as_py()), dtype=np.uint32)
        return found


@functools.lru_cache(maxsize=2)
def word_encoder(path: str, keep: int = 800_000) -> WordEncoder:
    """The encoder of this Python worker; later tasks of the worker find its words already encoded."""
    return WordEncoder(path, keep)
