"""Queries without a SQL statement, checked against brute-force Python on the landed tables."""

from __future__ import annotations

import collections
import datetime as dt

import numpy as np
import pytest

import brute as B
from paperdigest.params import DISCLAIMERS, MAP_PROMPT_TEMPLATE, REDUCE_PROMPT_TEMPLATE
from paperdigest.plans import daily as DY
from paperdigest.plans import feed_plans as FP
from paperdigest.plans import ingest_plans as IP
from paperdigest.plans import report_plans as RP
from paperdigest.plans.ann_plans import ann_topk

SCALES = ["sf0.01", "odd"]
RUN_END = dt.datetime(2024, 5, 15, 12)
RUN_START = dt.datetime(2024, 5, 8, 12)


def new_papers(folder):
    ledger = {r["entry_id"] for r in B.rows(folder, "processed_ledger")}
    best = {}
    for r in B.rows(folder, "feed_entries"):
        if not (B.usable(r) and B.wanted(r["categories"]) and RUN_START <= r["published"] <= RUN_END):
            continue
        aid = B.short_id(r["entry_id_full"])
        if aid in ledger:
            continue
        key = (r["fetched_at"], r["fetch_run_id"])
        if aid not in best or key > best[aid][0]:
            best[aid] = (key, r)
    return {a: r for a, (_, r) in best.items()}


@pytest.mark.parametrize("scale", SCALES)
def test_fetch_run_summary(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    feed = B.rows(folder, "feed_entries")
    expect = {}
    for run in B.rows(folder, "fetch_runs"):
        mine = [r for r in feed if r["fetch_run_id"] == run["run_id"]]
        distinct = {repr(sorted(r.items())) for r in mine}
        papers = {B.short_id(r["entry_id_full"]) for r in mine} - {None}
        expect[run["run_id"]] = (
            len(mine), sum(B.wanted(r["categories"]) for r in mine), sum(not B.usable(r) for r in mine),
            len(papers), len(mine) - len(distinct),
        )
    got = {r["run_id"]: tuple(r)[1:] for r in FP.fetch_run_summary(spark, folder).collect()}
    assert got == expect


@pytest.mark.parametrize("scale", SCALES)
def test_source_reconciliation(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    feed = B.rows(folder, "feed_entries")
    runs = B.rows(folder, "fetch_runs")
    groups = collections.defaultdict(list)
    for r in runs:
        groups[(r["started_at"].date(), r["days_ago"])].append(r)
    expect = {}
    for (day, _), members in groups.items():
        if len(members) < 2:
            continue
        ids = {m["run_id"]: {B.short_id(r["entry_id_full"]) for r in feed if r["fetch_run_id"] == m["run_id"]} - {None}
               for m in members}
        for m in members:
            others = set().union(*[v for k, v in ids.items() if k != m["run_id"]])
            rows = sum(1 for r in feed if r["fetch_run_id"] == m["run_id"])
            expect[m["run_id"]] = (day, m["mode"], m["status"], rows, len(ids[m["run_id"]]),
                                   len(ids[m["run_id"]] - others))
    got = {r["run_id"]: tuple(r)[1:] for r in FP.source_reconciliation(spark, folder).collect()}
    assert got == expect


@pytest.mark.parametrize("scale", SCALES)
def test_author_papers(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    acc = collections.defaultdict(set)
    for r in B.rows(folder, "index_nodes"):
        authors = (r["metadata"] or {}).get("authors")
        if authors is None:
            continue
        for name in authors.split(", "):
            name = name.strip()
            if name:
                acc[name].add((r["arxiv_id"], r["published_day"]))
    expect = {a: (len({p for p, _ in v}), min(d for _, d in v), max(d for _, d in v)) for a, v in acc.items()}
    got = {r["author"]: tuple(r)[1:] for r in IP.author_papers(spark, folder).collect()}
    assert got == expect


@pytest.mark.parametrize("scale", SCALES)
def test_chunk_text_and_index_summary(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    papers = new_papers(folder)
    expect = set()
    for aid, r in papers.items():
        for i, w in enumerate(B.windows(r["summary"].replace("\n", " "))):
            expect.add((aid, i, " ".join(w), len(w)))
    got = {tuple(r) for r in IP.chunk_text(spark, folder).collect()}
    assert got == expect

    indexed = [a for a, r in papers.items() if any(c.isascii() and c.isalpha() for c in r["summary"])]
    stored = {r["arxiv_id"] for r in B.rows(folder, "index_nodes")}
    windows = [" ".join(w) for a in indexed if a not in stored for w in B.windows(papers[a]["summary"])]
    nodes = sum(any(c.isascii() and c.isalpha() for c in w) for w in windows)
    got = IP.index_summary(spark, folder).collect()[0]
    assert tuple(got) == (len(papers), len(indexed), len(papers) - len(indexed), nodes)


@pytest.mark.parametrize("scale", SCALES)
def test_ledger_append_and_index_append(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    papers = new_papers(folder)
    letters = {a for a, r in papers.items() if any(c.isascii() and c.isalpha() for c in r["summary"])}
    base = {(r["entry_id"], r["processed_at"]) for r in B.rows(folder, "processed_ledger")}
    got = {tuple(r) for r in IP.ledger_append(spark, folder).collect()}
    assert got == base | {(a, "2024-05-15T12:00:00") for a in letters}

    indexed_before = {r["arxiv_id"] for r in B.rows(folder, "index_nodes")}
    added = IP.index_append(spark, folder).collect()
    want = {a for a in letters if a not in indexed_before}
    assert {r["arxiv_id"] for r in added} == want
    ids = [r["node_id"] for r in added]
    assert len(ids) == len(set(ids))
    assert min(ids, default=10**9) > max(r["node_id"] for r in B.rows(folder, "index_nodes"))
    for r in added:
        assert abs(sum(x * x for x in r["vector"]) - 1.0) < 1e-5
        assert r["published_day"] == papers[r["arxiv_id"]]["published"].date()


def test_ingest_rerun_adds_nothing_the_second_time(spark, data_dir):
    got = [tuple(r) for r in IP.ingest_rerun(spark, f"{data_dir}/sf0.01").orderBy("run_no").collect()]
    assert got[0][0] == 1 and got[0][1] > 0 and got[0][2] > 0
    assert got[1] == (2, 0, 0)


def _latest_maps(folder):
    best = {}
    for r in B.rows(folder, "llm_outputs"):
        if r["stage"] != "map":
            continue
        k = (r["report_run_id"], r["chunk_id"])
        if k not in best or (r["created_at"], r["output_id"]) > (best[k]["created_at"], best[k]["output_id"]):
            best[k] = r
    return best


@pytest.mark.parametrize("scale", SCALES + ["sf0.1"])
def test_reduce_post(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    maps = _latest_maps(folder)
    expect = {}
    for run in {k[0] for k in maps}:
        seen, order = {}, []
        for chunk in sorted(c for r, c in maps if r == run):
            for i in B.CITE.findall(maps[(run, chunk)]["text"] or ""):
                if i not in seen:
                    seen[i] = chunk
                    order.append(i)
        post = B.START + "\n" + "\n".join(f"[arXiv:{i}]" for i in order) + "\n" + B.END
        expect[run] = (post, len(order), len(set(seen.values())))
    got = {r["report_run_id"]: tuple(r)[1:] for r in RP.reduce_post(spark, folder).collect()}
    assert got == expect


@pytest.mark.parametrize("scale", SCALES + ["sf0.1"])
def test_post_rule_check(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    maps = _latest_maps(folder)
    expect = {}
    for r in B.rows(folder, "llm_outputs"):
        if r["stage"] != "reduce":
            continue
        text = r["text"] or ""
        cites = B.CITE.findall(text)
        counts = collections.Counter(cites)
        used = {c for (run, c), m in maps.items()
                if run == r["report_run_id"] and set(B.CITE.findall(m["text"] or "")) & set(cites)}
        has = r["text"] is not None and B.MARKED.search(text) is not None
        expect[r["output_id"]] = (r["report_run_id"], has, sum(1 for v in counts.values() if v > 1), len(used),
                                  has and len(used) >= 3)
    got = {r["output_id"]: tuple(r)[1:] for r in RP.post_rule_check(spark, folder).collect()}
    assert got == expect


@pytest.mark.parametrize("scale", SCALES + ["sf0.1"])
def test_sentences_reassembly_and_translation(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    terms = {}
    for g in B.rows(folder, "glossary_terms"):
        if g["lang"] == "tr":
            terms.setdefault(g["term"], g["translation"])
    split, joined, translated = set(), {}, {}
    for r in B.rows(folder, "llm_outputs"):
        if r["stage"] != "reduce" or r["text"] is None:
            continue
        b = B.body(r["text"])
        lines = []
        for ln, line in enumerate(b.split("\n")):
            sents = B.sentences(line.strip())
            split.update((r["output_id"], ln, sn, s) for sn, s in enumerate(sents))
            lines.append(" ".join(sents))
        joined[r["output_id"]] = "\n".join(lines)
        translated[r["output_id"]] = "\n".join(
            " ".join(terms.get(t, t) for t in line.strip().split(" ")) for line in b.split("\n")
        )
    assert {tuple(r) for r in RP.sentence_split(spark, folder).collect()} == split
    assert {r["output_id"]: r["text"] for r in RP.reassemble_text(spark, folder).collect()} == joined
    got = {r["output_id"]: (r["lang"], r["text"]) for r in RP.translate_text(spark, folder).collect()}
    assert got == {k: ("tr", v) for k, v in translated.items()}
    model = {r["output_id"]: r["text"] for r in RP.translate_model(spark, folder).collect()}
    assert model.keys() == translated.keys()


@pytest.mark.parametrize("scale", SCALES + ["sf0.1"])
def test_post_render_and_sink(spark, data_dir, scale, scratch):
    folder = f"{data_dir}/{scale}"
    terms = {}
    for g in B.rows(folder, "glossary_terms"):
        if g["lang"] == "tr":
            terms.setdefault(g["term"], g["translation"])
    best = {}
    for r in B.rows(folder, "llm_outputs"):
        if r["stage"] == "reduce":
            k = r["run_date"]
            if k not in best or (r["created_at"], r["output_id"]) > (best[k]["created_at"], best[k]["output_id"]):
                best[k] = r
    expect = {}
    for day, r in best.items():
        b = B.body(r["text"])
        if not b:
            continue
        d = day.isoformat()
        tr = "\n".join(" ".join(terms.get(t, t) for t in ln.strip().split(" ")) for ln in b.split("\n"))
        expect[(day, "en")] = (f"EN_post_{d}.md", DISCLAIMERS["en"] + b + "\n\n---\n\n" + f"*Posted on: {d}*")
        expect[(day, "tr")] = (f"TR_post_{d}.md", DISCLAIMERS["tr"] + tr + "\n\n---\n\n" + f"*Yayın tarihi: {d}*")
    got = {(r["run_date"], r["lang"]): (r["file_name"], r["file_text"]) for r in RP.post_render(spark, folder).collect()}
    assert got == expect

    out = f"{scratch}/posts"
    back = {(r["run_date"], r["lang"]): (r["file_name"], r["content"])
            for r in RP.post_sink(spark, folder, out_root=out).collect()}
    assert back == expect
    again = {(r["run_date"], r["lang"]): (r["file_name"], r["content"])
             for r in RP.post_sink(spark, folder, out_root=out).collect()}
    assert again == expect


def test_prompts_fill_templates_verbatim(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    ctx = {r["chunk_id"]: r["context"] for r in RP.map_context(spark, folder).collect()}
    for r in RP.map_prompt(spark, folder).collect():
        assert r["prompt"] == MAP_PROMPT_TEMPLATE.replace("{context_str}", ctx[r["chunk_id"]])
    rctx = {r["report_run_id"]: r["context"] for r in RP.reduce_context(spark, folder).collect()}
    for r in RP.reduce_prompt(spark, folder).collect():
        assert r["prompt"] == REDUCE_PROMPT_TEMPLATE.replace("{context_str}", rctx[r["report_run_id"]])


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_map_representatives_brute_force(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    q = next(r for r in B.rows(folder, "retrieval_queries") if r["query_id"] == 1)
    qv = np.array(q["vector"], dtype=np.float32).astype(np.float64)
    nodes = [r for r in B.rows(folder, "index_nodes")
             if r["published_day"] == dt.date(2024, 5, 14) and r["vector"] is not None and len(r["vector"]) == 64]
    for r in nodes:
        v = np.array(r["vector"], dtype=np.float32).astype(np.float64)
        r["_d"] = round(float(sum((a - b) * (a - b) for a, b in zip(v, qv))), 6)
    top = sorted(nodes, key=lambda r: (r["_d"], r["node_id"]))[:100]
    expect = {}
    for c in range((len(top) + 19) // 20):
        chunk = top[c * 20 : c * 20 + 20]
        vs = np.array([np.array(r["vector"], dtype=np.float32).astype(np.float64) for r in chunk])
        cent = vs.mean(axis=0)
        scored = sorted(chunk, key=lambda r: (round(float(((np.array(r["vector"], dtype=np.float32).astype(np.float64) - cent) ** 2).sum()), 6), r["node_id"]))
        for pos, r in enumerate(scored[:3], start=1):
            expect[(c, pos)] = (r["node_id"], r["arxiv_id"], r["metadata"]["title"].strip() + f" [arXiv:{r['arxiv_id']}]")
    got = {(r["chunk_id"], r["pos"]): (r["node_id"], r["arxiv_id"], r["line"])
           for r in RP.map_representatives(spark, folder).collect()}
    assert got == expect


def test_stage_status(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    ledger = {r["entry_id"] for r in B.rows(folder, "processed_ledger")}
    start = dt.datetime(2024, 5, 14, 12)
    ingest = {B.short_id(r["entry_id_full"]) for r in B.rows(folder, "feed_entries")
              if B.usable(r) and B.wanted(r["categories"]) and start <= r["published"] <= RUN_END} - ledger
    retrieve = sum(1 for r in B.rows(folder, "index_nodes") if r["published_day"] == dt.date(2024, 5, 14))
    post = sum(1 for r in B.rows(folder, "llm_outputs")
               if r["stage"] == "reduce" and r["run_date"] == dt.date(2024, 5, 15) and B.body(r["text"]))
    counts = [len(ingest), retrieve, post]
    expect, stopped = [], False
    for i, (name, n) in enumerate(zip(["ingest", "retrieve", "post"], counts), start=1):
        if stopped:
            expect.append((i, name, None, "skipped"))
        elif n == 0:
            expect.append((i, name, n, "stopped"))
            stopped = True
        else:
            expect.append((i, name, n, "ok"))
    got = [tuple(r) for r in DY.stage_status(spark, folder).orderBy("stage_no").collect()]
    assert got == expect


def test_ann_recall_at_least_ninety_percent(spark, data_dir):
    from paperdigest.plans import retrieval_plans as TP

    folder = f"{data_dir}/sf0.1"
    exact = collections.defaultdict(set)
    for r in TP.multi_query_topk(spark, folder).collect():
        exact[r["query_id"]].add(r["node_id"])
    approx = collections.defaultdict(list)
    for r in ann_topk(spark, folder).collect():
        approx[r["query_id"]].append(r)
    recalls = []
    for qid, ids in exact.items():
        got = {r["node_id"] for r in approx[qid]}
        recalls.append(len(got & ids) / len(ids))
    assert sum(recalls) / len(recalls) >= 0.9
    for qid, rs in approx.items():
        ranks = [r["rank"] for r in sorted(rs, key=lambda r: r["rank"])]
        assert ranks == list(range(1, len(rs) + 1))
