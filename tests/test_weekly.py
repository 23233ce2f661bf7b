"""The weekly document against a plain-Python version of the same job."""

from __future__ import annotations

import collections
import datetime as dt
import hashlib
import math
import re

import brute as B
import pytest

from paperdigest.plans import ingest_plans as IP
from paperdigest.plans.weekly import weekly_digest


def embed(text: str) -> list[float] | None:
    counts = [0] * 64
    for token in re.findall("[a-z]+", text.lower()):
        counts[int(hashlib.md5(token.encode()).hexdigest()[:6], 16) % 64] += 1
    norm = math.sqrt(sum(c * c for c in counts))
    return [c / norm for c in counts] if norm else None


def distance(a, b) -> float:
    return round(sum((x - y) ** 2 for x, y in zip(a, b)), 6)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_weekly_digest(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    titles = {}
    for r in sorted((r for r in B.rows(folder, "feed_entries") if B.usable(r) and B.wanted(r["categories"])),
                    key=lambda r: (r["fetched_at"], r["fetch_run_id"])):
        titles[B.short_id(r["entry_id_full"])] = r["title"]
    nodes = [(r["published_day"], r["arxiv_id"], r["chunk_no"], r["node_id"], r["text"], r["metadata"]["title"]) for r in B.rows(folder, "index_nodes")]
    nodes += [(r["published_day"], r["arxiv_id"], r["chunk_no"], r["node_id"], r["text"], titles[r["arxiv_id"]])
              for r in IP.index_append(spark, folder).collect()]
    query = embed(next(r["query_text"] for r in B.rows(folder, "retrieval_queries") if r["query_id"] == 1))

    days = collections.defaultdict(list)
    for day, *rest, text, title in nodes:
        vector = embed(text)
        if vector and dt.date(2024, 5, 8) <= day <= dt.date(2024, 5, 14):
            days[day].append((distance(vector, query), *rest, vector, title))
    sections = []
    for day in sorted(days):
        top = sorted(days[day], key=lambda n: n[:4])[:20]
        centre = [sum(n[4][i] for n in top) / len(top) for i in range(64)]
        named: dict[str, str] = {}
        for n in sorted(top, key=lambda n: (distance(n[4], centre), *n[1:4])):
            named.setdefault(n[1], " ".join((n[5] or "").split()))
        lines = [f"{title} [arXiv:{paper}]" for paper, title in list(named.items())[:3]]
        sections.append(f"## {day}\n\n" + "\n".join(lines))
    english = "\n\n".join(sections)
    terms = {r["term"]: r["translation"] for r in B.rows(folder, "glossary_terms") if r["lang"] == "tr"}
    turkish = "\n".join(" ".join(terms.get(w, w) for w in line.split(" ")) for line in english.split("\n"))

    got = {r["lang"]: (r["n_days"], r["document"]) for r in weekly_digest(spark, folder).collect()}
    assert got == {"en": (len(days), english), "tr": (len(days), turkish)}
