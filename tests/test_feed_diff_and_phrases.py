"""Differences of two fetches, and translation by phrases, against plain Python."""

from __future__ import annotations

import collections
import itertools
import random

import brute as B
import pytest

from paperdigest.operators.translation import translate_phrases
from paperdigest.plans import feed_plans as FP
from paperdigest.plans import model_posts as MP


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_feed_diff(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    rows = collections.defaultdict(lambda: collections.defaultdict(list))
    for r in B.rows(folder, "feed_entries"):
        rows[r["fetch_run_id"]][r["entry_id_full"]].append({c: repr(v) for c, v in r.items() if c not in ("fetch_run_id", "fetched_at")})
    expected = {}
    for a, b in itertools.permutations(B.rows(folder, "fetch_runs"), 2):
        if a["run_id"] < b["run_id"] and (a["started_at"].date(), a["days_ago"]) == (b["started_at"].date(), b["days_ago"]):
            left, right = rows[a["run_id"]], rows[b["run_id"]]
            for entry in set(left) | set(right):
                x, y = left.get(entry, []), right.get(entry, [])
                nx, ny = (collections.Counter(tuple(sorted(r.items())) for r in side) for side in (x, y))
                changed = sorted(c for c in (x or y)[0] if x and y and {r[c] for r in x} != {r[c] for r in y})
                if nx != ny:
                    expected[a["run_id"], b["run_id"], entry] = ((nx - ny).total(), (ny - nx).total(), changed)
    found = FP.feed_diff(spark, folder).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found} == expected and len(found) == len(expected)


def naive(text: str, phrases: dict[str, str], terms: dict[str, str]) -> str:
    lines = []
    for line in text.split("\n"):
        words, out = line.split(" "), []
        while words:
            hits = [n for n in range(1, len(words) + 1) if "" not in words[:n] and " ".join(words[:n]) in phrases]
            n = max(hits, default=1)
            out.append(phrases[" ".join(words[:n])] if hits else terms.get(words[0], words[0]))
            words = words[n:]
        lines.append(" ".join(out))
    return "\n".join(lines)


def test_phrases_on_random_texts(spark):
    chance = random.Random(4)
    phrases = {" ".join(chance.choice("abcd") for _ in range(chance.randint(1, 5))): f"P{i}" for i in range(40)}
    terms = {"a": "A", "b": "b a", "e": "E"}
    texts = ["".join(chance.choice(["a", "b", "c", "d", "e.", " ", " ", " ", "\n"]) for _ in range(80)) for _ in range(60)] + ["", " ", "\n\n", None]
    entries = [(p, "tr", t) for p, t in phrases.items()]
    odd = [("a  b", "tr", "never"), (" a", "tr", "never"), ("a\nb", "tr", "never"), ("", "tr", "never"), ("c", "de", "never")]
    found = translate_phrases(
        spark.createDataFrame(list(enumerate(texts)), "output_id long, text string"),
        spark.createDataFrame(entries + odd + entries[:3], "phrase string, lang string, translation string"),
        spark.createDataFrame([(t, "tr", x) for t, x in terms.items()], "term string, lang string, translation string"),
    )
    assert {r[0]: r[1] for r in found.collect()} == {i: t if t is None else naive(t, phrases, terms) for i, t in enumerate(texts)}


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_stored_texts(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    phrases, terms = ({r[key]: r["translation"] for r in B.rows(folder, table) if r["lang"] == "tr"} for table, key in (("glossary_phrases", "phrase"), ("glossary_terms", "term")))
    found = {r[0]: r[1] for r in MP.phrase_translation(spark, folder).collect()}
    assert found == {r["output_id"]: naive(r["text"], phrases, terms) for r in B.rows(folder, "llm_outputs")}
