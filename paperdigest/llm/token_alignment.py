"""Alignment of two tokenizers: which tokens of one cover the same bytes as which of the other, over a whole corpus.

Two tokens are linked where their byte ranges overlap. For every pair of ids an
inverted list says in which documents it is linked: one bitmap of documents for
each binary digit of the number of links, without its empty words. The bits set
in them give the pair's documents and links, which are added up over the
corpus. The lists then carry these scores back to their documents.
"""

from __future__ import annotations

import base64
import functools
import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperdigest.llm.tables import ranges, stage, text_slices
from paperdigest.llm.words import words_of_lists

#: How texts are split before the ranks of a ``.tiktoken`` file apply.
RANK_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_CUT = "\x00"
#: White space that a piece can hold behind other characters, or that the tokenizers take differently.
_ENTANGLED = r"[\x00\t\v\f\r\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
_SPACE = "\u2581"


def _lists(sizes: np.ndarray, values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), values)


@dataclass
class Units:
    """Aligned text units: unit u has the links from ``first[u]`` to ``first[u + 1]``, each a pair of ids as one number."""

    links: np.ndarray
    first: np.ndarray
    counts: np.ndarray  # a row for each unit: tokens of both kinds, groups, and 1 if both give the unit's own bytes
    groups: pa.Array

    @classmethod
    def none(cls) -> Units:
        return cls(np.zeros(0, np.int64), np.zeros(1, np.int64), np.zeros((0, 4), np.int64), pa.array([], pa.string()))

    def __add__(self, more: Units) -> Units:
        return Units(
            np.concatenate([self.links, more.links]), np.concatenate([self.first, self.first[-1] + more.first[1:]]),
            np.concatenate([self.counts, more.counts]), pa.concat_arrays([self.groups, more.groups]),
        )


class Aligner:
    """Aligns the tokens of a ``.tiktoken`` rank file with those of a ``sentencepiece`` model.

    No token of either reaches from a word into the space after it. So a text is
    cut before its white space, and each distinct unit is aligned once. When
    more than ``keep`` units are known, only those met again stay known. Texts
    with other white space than spaces and newlines are one unit each.
    """

    def __init__(self, ranks_path: str, pieces_path: str, keep: int = 400_000):
        import sentencepiece
        import tiktoken

        with open(ranks_path, "rb") as f:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
        self.a = tiktoken.Encoding("ranks", pat_str=RANK_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_file=pieces_path)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace(_SPACE, " ").encode() for i, p in enumerate(pieces)]
        self.a_sizes = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
        self.a_sizes[list(ranks.values())] = list(map(len, ranks))
        self.b_sizes, self.space = np.array(list(map(len, self.b_bytes))), self.b.piece_to_id(_SPACE)
        self.keep, self.known, self.units = keep, {}, Units.none()

    def _pieces(self, units: list[str]) -> list[list[int]]:
        """Piece ids of units inside a text; the model puts a space before whatever it encodes."""
        found = self.b.encode([u[1:] if u[0] == " " else u for u in units], num_threads=1)
        return [(ids or [self.space]) if u[0] == " " else ids[1:] for u, ids in zip(units, found)]

    def _align(self, units: list[str]) -> Units:
        a, b, n = list(map(self.a.encode_ordinary, units)), self._pieces(units), len(units)
        same = np.array([b"".join(map(self.b_bytes.__getitem__, ids)) == u.encode() for u, ids in zip(units, b)], dtype=bool)
        sides = []
        for ids, sizes in ((a, self.a_sizes), (b, self.b_sizes)):
            ids = [x if fits else [] for x, fits in zip(ids, same)]
            flat = np.fromiter((i for x in ids for i in x), np.int64)
            sides.append((flat, np.cumsum(sizes[flat]), np.fromiter(map(len, ids), np.int64, n)))
        (a_ids, a_ends, a_counts), (b_ids, b_ends, b_counts) = sides
        ends = np.union1d(a_ends, b_ends)  # between two of them lies exactly one overlap of two tokens
        a_at, b_at, owner = np.searchsorted(a_ends, ends), np.searchsorted(b_ends, ends), np.repeat(np.arange(n), a_counts)
        shared = np.isin(a_ends, b_ends)
        strings = []
        for ids, token_ends, _ in sides:
            sizes = np.diff(np.searchsorted(token_ends, a_ends[shared], side="right"), prepend=0)
            strings.append(pc.binary_join(_lists(sizes, pa.array(ids).cast(pa.string())), ","))
        n_groups = np.bincount(owner[shared], minlength=n)
        return Units(
            a_ids[a_at] << 32 | b_ids[b_at], np.append(0, np.cumsum(np.bincount(owner[a_at], minlength=n))),
            np.column_stack([a_counts, b_counts, n_groups, same]), pc.binary_join(_lists(n_groups, pc.binary_join_element_wise(*strings, "|")), ";"),
        )

    def _learn(self, units: list[str]) -> None:
        if len(self.known) > self.keep:
            again = [u for u in units if u in self.known]
            places = np.fromiter(map(self.known.__getitem__, again), np.int64, len(again))
            owner, position = ranges(np.diff(self.units.first)[places])
            links = self.units.links[self.units.first[places][owner] + position]
            first = np.append(0, np.cumsum(np.diff(self.units.first)[places]))
            self.units = Units(links, first, self.units.counts[places], self.units.groups.take(pa.array(places)))
            self.known = dict(zip(again, range(len(again))))
        if new := [u for u in units if u not in self.known]:
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
            self.units += self._align(new)

    def align(self, texts: pa.Array) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray]:
        """For every text its counts (tokens of both kinds, groups, links) and the digest of its groups; then text and id pair of every link.

        Both tokenizers see a text with a space before it. Null and empty texts
        have no tokens, nor have those that the pieces do not give back.
        """
        texts = pc.fill_null(texts, "")
        texts = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(" ", texts, ""))
        whole = pc.match_substring_regex(texts, _ENTANGLED)
        cut = pc.split_pattern(pc.replace_substring_regex(pc.if_else(whole, "", texts), r"[ \n]+", _CUT + r"\0"), _CUT)
        words = words_of_lists(pc.if_else(whole, _lists(np.ones(len(texts), np.int64), texts), cut))
        units = words.vocabulary.to_pylist()
        self._learn(units)
        codes = np.fromiter(map(self.known.__getitem__, units), np.int64, len(units))[words.codes]
        counts = np.diff(np.vstack([np.zeros((1, 4), np.int64), np.cumsum(self.units.counts[codes], axis=0)])[words.starts], axis=0)
        right = counts[:, 3] == words.counts
        text = words.text_of()
        codes, text = codes[right[text]], text[right[text]]
        groups = pc.binary_join(_lists(np.bincount(text, minlength=len(texts)), self.units.groups.take(pa.array(codes))), ";")
        digests = [hashlib.sha256(g.as_buffer()).hexdigest() if len(g.as_buffer()) else "" for g in groups]
        owner, position = ranges(np.diff(self.units.first)[codes])
        text, links = text[owner], self.units.links[self.units.first[codes][owner] + position]
        counts[:, 3] = np.bincount(text, minlength=len(texts))
        return counts * right[:, None], digests, text, links


@functools.lru_cache(maxsize=1)
def aligner(ranks_path: str, pieces_path: str) -> Aligner:
    """The aligner of this Python worker; later tasks of the worker find its units already aligned."""
    return Aligner(ranks_path, pieces_path)


def inverted_lists(text: np.ndarray, links: np.ndarray) -> dict[str, pa.Array]:
    """One list for every linked pair: its texts and links, the numbers of its non-empty bitmap words, and these words for each digit."""
    pairs, pair = np.unique(links, return_inverse=True)
    keys, times = np.unique(pair * (int(text.max(initial=0)) + 1) + text, return_counts=True)
    pair, text = np.divmod(keys, int(text.max(initial=0)) + 1)
    opens = np.flatnonzero(np.diff(pair * (1 << 32) + (text >> 6), prepend=-1))
    bits = np.uint64(1) << (text & 63).astype(np.uint64)
    digits = int(times.max(initial=0)).bit_length()
    planes = np.array([np.bitwise_or.reduceat(np.where(times >> d & 1, bits, np.uint64(0)), opens) for d in range(digits)])
    words = np.bincount(pair[opens], minlength=len(pairs))
    depth = np.frexp(np.maximum.reduceat(times, np.searchsorted(pair, np.arange(len(pairs)))))[1]
    owner, position = ranges(words * depth)
    values = planes[position // words[owner], (np.cumsum(words) - words)[owner] + position % words[owner]]
    return {
        "pair": pa.array(pairs), "n_docs": pa.array(np.bincount(pair)), "n_links": pa.array(np.bincount(pair, times).astype(np.int64)),
        "words": _lists(words, pa.array((text[opens] >> 6).astype(np.int32))), "planes": _lists(words * depth, pa.array(values.view(np.int64))),
    }


def _align_documents(docs: DataFrame, ranks_path: str, pieces_path: str, id_col: str, text_col: str) -> DataFrame:
    """Two kinds of rows for each block of documents: a row for every document, and the inverted list of every linked pair."""
    names = ["block", "place", id_col, "n_a", "n_b", "n_groups", "links", "groups_sha256", "pair", "n_docs", "n_links", "words", "planes"]
    id_kind = docs.schema[id_col].dataType.simpleString()
    kinds = ["long", "long", id_kind, "long", "long", "long", "long", "string", "long", "long", "long", "array<int>", "array<long>"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, tool = TaskContext.get().partitionId() << 32, aligner(ranks_path, pieces_path)
        for batch in batches:
            for rows in text_slices(batch, text_col):
                counts, digests, text, links = tool.align(rows.column(text_col))
                found = {"place": pa.array(np.arange(rows.num_rows)), id_col: rows.column(id_col), "groups_sha256": pa.array(digests, pa.string())}
                found |= dict(zip(("n_a", "n_b", "n_groups", "links"), map(pa.array, counts.T.copy())))
                for part in (found, inverted_lists(text, links)) if len(links) else (found,):
                    n = len(next(iter(part.values())))
                    part["block"] = pa.array(np.full(n, block))
                    empty = {"groups_sha256": pa.string(), "words": pa.list_(pa.int32()), "planes": pa.list_(pa.int64()), id_col: rows.column(id_col).type}
                    yield pa.record_batch([part.get(c, pa.nulls(n, empty.get(c, pa.int64()))) for c in names], names=names)
                block += 1

    return docs.select(id_col, text_col).mapInArrow(run, ", ".join(f"`{c}` {kind}" for c, kind in zip(names, kinds)))


def _sums_by_document(lists: DataFrame) -> DataFrame:
    """Carry ``score`` and ``best`` of every inverted list back: their sums over the links of each document, in part."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, planes = batch.column("words"), batch.column("planes")
            n_words = words.value_lengths().to_numpy()
            owner, position = ranges(planes.value_lengths().to_numpy())
            digit, word = np.divmod(position, n_words[owner])
            at = words.flatten().to_numpy()[(np.cumsum(n_words) - n_words)[owner] + word]
            bits = np.unpackbits(planes.flatten().to_numpy().astype("<i8").view(np.uint8), bitorder="little")
            row, bit = np.divmod(np.flatnonzero(bits), 64)
            owner, times = owner[row], 1 << digit[row]
            blocks, block = np.unique(batch.column("block").to_numpy(), return_inverse=True)
            keys, doc = np.unique(block[owner] << 32 | (at[row].astype(np.int64) * 64 + bit), return_inverse=True)
            score, best = np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
            np.add.at(score, doc, times * batch.column("score").to_numpy()[owner])
            np.add.at(best, doc, times * batch.column("best").to_numpy()[owner])
            yield pa.record_batch([pa.array(blocks[keys >> 32]), pa.array(keys & 0xFFFFFFFF), pa.array(score), pa.array(best)], names=["block", "place", "score", "best"])

    return lists.select("block", "words", "planes", "score", "best").mapInArrow(run, "block long, place long, score long, best long")


def align_tokenizers(docs: DataFrame, ranks_path: str, pieces_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How well the tokens of two tokenizers fit each other in every document.

    A text's tokens ``n_a`` and ``n_b`` fall into ``n_groups`` at the bytes where
    tokens of both end, and have ``n_links`` overlaps. A link's count is that of
    its pair of ids over all documents: ``count_sum`` adds them up, and
    ``n_best`` are the links whose count is the highest of their piece.
    ``groups_sha256`` is the digest of the groups, written ``a1,a2|b1;a3|b2``.

    Null and empty texts, and those that the pieces do not give back byte for
    byte, have zeros and an empty digest. Texts are aligned whole, however long,
    and repeated rows count each.
    """
    rows = stage(_align_documents(docs, ranks_path, pieces_path, id_col, text_col), "token-alignment")
    lists = rows.filter("pair IS NOT NULL")
    scores = stage(lists.groupBy("pair").agg(F.sum("n_links").alias("score")).withColumn("piece", F.col("pair").bitwiseAND(0xFFFFFFFF)), "pair-scores")
    highest = scores.groupBy("piece").agg(F.max("score").alias("highest"))
    scores = stage(scores.join(highest, "piece").select("pair", "score", (F.col("score") == F.col("highest")).cast("long").alias("best")), "pair-scores")
    # Merged at every size: the scores have no bound that would let each task hold them all.
    scored = lists.select("pair", "block", "words", "planes").join(scores.hint("merge"), "pair").repartition("block").sortWithinPartitions("block")
    sums = _sums_by_document(scored).groupBy("block", "place").agg(F.sum("score").alias("count_sum"), F.sum("best").alias("n_best"))
    found = rows.filter("pair IS NULL").join(sums, ["block", "place"], "left")
    return found.select(
        id_col, "n_a", "n_b", "n_groups", F.col("links").alias("n_links"), F.coalesce("n_best", F.lit(0)).alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256",
    )
