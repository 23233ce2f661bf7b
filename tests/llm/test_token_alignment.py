"""Token alignment against a walk through both token lists; all texts are made up for the tests."""

from __future__ import annotations

import base64
import hashlib
import os
import random
from collections import Counter

import pyarrow as pa
import sentencepiece
import tiktoken

from paperdigest.llm.token_alignment import RANK_PATTERN, Aligner, align_tokenizers

RANKS, PIECES = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model"))
ODD = ["a\rb; \r\n x", "é　 x y", "  two  spaces \n\n lines \n", "▁x", "<s> a<|endoftext|>", " ", "\n", "\x00 a", "\U0001f600 ok", "", None, "a\tb", ";\r", "x" * 20_000]


def walk(a: list[tuple[int, bytes]], b: list[tuple[int, bytes]]) -> tuple[list, list]:
    """Links and groups of two token lists over the same bytes."""
    links, groups, i, j, a_end, b_end, start = [], [], 0, 0, len(a[0][1]), len(b[0][1]), (0, 0)
    while True:
        links.append((a[i][0], b[j][0]))
        step = (a_end <= b_end, b_end <= a_end)
        i, j = i + step[0], j + step[1]
        if all(step):
            groups.append("|".join(",".join(str(t) for t, _ in side) for side in (a[start[0] : i], b[start[1] : j])))
            start = i, j
        if i == len(a):
            return links, groups
        a_end, b_end = a_end + step[0] * len(a[i][1]), b_end + step[1] * len(b[j][1])


def expected(texts: list[str | None]) -> list[tuple]:
    with open(RANKS, "rb") as f:
        ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, f)}
    first, second = tiktoken.Encoding("x", pat_str=RANK_PATTERN, mergeable_ranks=ranks, special_tokens={}), sentencepiece.SentencePieceProcessor(model_file=PIECES)
    found = []
    for text in texts:
        a = [(t, first.decode_single_token_bytes(t)) for t in first.encode_ordinary(f" {text}")] if text else []
        b = [(t, bytes([int(second.id_to_piece(t)[3:5], 16)]) if second.is_byte(t) else second.id_to_piece(t).replace("▁", " ").encode()) for t in second.encode(text or "")]
        fits = a and b"".join(x for _, x in b) == f" {text}".encode()
        found.append((len(a), len(b), *walk(a, b)) if fits else None)
    count = Counter(link for f in found if f for link in f[2])
    highest = {}
    for (_, piece), n in count.items():
        highest[piece] = max(n, highest.get(piece, 0))
    return [
        (f[0], f[1], len(f[3]), len(f[2]), sum(count[x] == highest[x[1]] for x in f[2]), sum(count[x] for x in f[2]), hashlib.sha256(";".join(f[3]).encode()).hexdigest())
        if f else (0, 0, 0, 0, 0, 0, "") for f in found
    ]


def test_alignment_equals_a_walk_through_both_lists(spark):
    chance = random.Random(3)
    texts = ODD + ["".join(chance.choice(["ther", "ing", " ", " ", "\n", ", ", "ü", "42", "中", "."]) for _ in range(chance.randint(1, 300))) for _ in range(150)]
    texts += texts[20:25]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, block long").repartition(3)
    rows = align_tokenizers(docs, RANKS, PIECES).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in rows] == expected(texts)
    assert align_tokenizers(docs.limit(0), RANKS, PIECES).count() == 0


def test_forgetting_units_changes_nothing():
    texts = [pa.array([f"one word {i}", "again and again", f"{i} {i + 1}"]) for i in range(6)]
    small, large = Aligner(RANKS, PIECES, keep=3), Aligner(RANKS, PIECES)
    for batch in texts:
        for x, y in zip(small.align(batch), large.align(batch)):
            assert list(map(str, x)) == list(map(str, y))
