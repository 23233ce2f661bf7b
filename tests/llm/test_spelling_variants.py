"""Words one edit apart, against a comparison of all pairs; all words are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from paperdigest.llm.spelling_variants import spelling_variants, text_words

SYLLABLES = "ba be do ka na né ro ßo ta ti aa nn".split()


def one_edit(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if a == b or len(b) - len(a) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(counts: Counter, min_chars: int, dominance: int) -> dict[str, tuple]:
    n = {w: c for w, c in counts.items() if len(w) >= min_chars and c >= 2}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    best = {w: min(near[w], key=lambda v: (-n[v], v)) for w in n if near[w]}
    form = {w: v for w, v in best.items() if n[v] >= dominance * n[w]}
    root = {w: w for w in n}
    for w in n:
        while root[w] in form:
            root[w] = form[root[w]]
    return {w: (form.get(w), root[w], n[w], len(near[w]), n.get(form.get(w))) for w in n}


@pytest.mark.parametrize("min_chars, dominance", [(7, 10), (4, 2), (1, 3)])
def test_variants_equal_a_comparison_of_all_pairs(spark, min_chars, dominance):
    chance = random.Random(min_chars)
    counts = Counter()
    for _ in range(250):
        word = "".join(chance.choice(SYLLABLES) for _ in range(chance.randint(1, 5)))
        counts[word] += chance.choice([1, 2, 3, 30, 400])
        for _ in range(2):
            i = chance.randrange(len(word))
            counts[word[:i] + chance.choice(["", "a", "n", word[i] * 2]) + word[i + 1 :]] += chance.choice([1, 2, 5])
    counts.pop("", None)
    counts["z" * 5_000], counts["z" * 5_001] = 2, 50
    rows = [(w,) for w, n in counts.items() for _ in range(n)] + [(None,), ("",)]
    found = spelling_variants(spark.createDataFrame(rows, "word string"), min_chars=min_chars, dominance=dominance)
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == expected(counts, min_chars, dominance)


def test_no_words(spark):
    words = spark.createDataFrame([("seldom",), ("once only",)], "word string")
    assert spelling_variants(words).count() == 0 and spelling_variants(words.limit(0)).count() == 0


def test_text_words(spark):
    texts = spark.createDataFrame([("ÀB c-d3é Été",), (None,), ("",)], "text string")
    assert [r[0] for r in texts.select(text_words(texts["text"])).collect()] == [["Àb", "c", "d", "é", "Été"], [], []]
