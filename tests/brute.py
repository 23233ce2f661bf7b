"""Plain-Python restatements of query rules, used as brute-force references in tests."""

from __future__ import annotations

import re

import pyarrow.parquet as pq

WANTED = {"cs.AI", "cs.LG", "cs.CL", "cs.CV", "cs.NE", "stat.ML", "cs.IR", "cs.DB"}
START, END = "<<<POST_START>>>", "<<<POST_END>>>"
CITE = re.compile(r"\[arXiv:(\d{4}\.\d{4,}[\w\-]*)\]")
MARKED = re.compile(re.escape(START) + "(.*?)" + re.escape(END), re.S)
SENT = re.compile(r"(?<=[.!?])\s+")


def rows(folder: str, table: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def short_id(url):
    if url is None or "/abs/" not in url:
        return None
    return url.split("/abs/")[-1]


def wanted(cats) -> bool:
    return cats is not None and any(c in WANTED for c in cats if c is not None)


def usable(r) -> bool:
    return all(r[c] is not None for c in ("entry_id_full", "published", "summary", "authors"))


def body(text):
    if text is None:
        return None
    m = MARKED.search(text)
    return (m.group(1) if m else text).strip()


def windows(text: str, size=200, step=170, tail=30) -> list[list[str]]:
    words = text.split()
    n = len(words)
    if n == 0:
        return []
    out, s = [], 0
    while s == 0 or s + tail < n:
        out.append(words[s : s + size])
        s += step
    return out


def sentences(line: str) -> list[str]:
    return SENT.split(line)
