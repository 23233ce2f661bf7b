"""Rebuild, repair and backfill of index and ledger against plain-Python versions, with stops in between."""

from __future__ import annotations

import collections
import datetime as dt
import os
import uuid

import brute as B
import pytest
from pyspark.sql import functions as F

from paperdigest.params import DEFAULT_RUN
from paperdigest.plans import backfill as BF
from paperdigest.plans import index_upkeep as UK
from paperdigest.plans.ingest_job import build_nodes
from paperdigest.sources.store import Ledger, VectorIndex
from paperdigest.sources.tables import Tables
from paperdigest.sources.versions import VersionedIndex


def has_letter(text: str) -> bool:
    return any(c.isascii() and c.isalpha() for c in text)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_rebuild_holds_every_recorded_paper(spark, data_dir, scratch, scale):
    folder = f"{data_dir}/{scale}"
    ids, latest = {r["entry_id"] for r in B.rows(folder, "processed_ledger")}, {}
    for r in B.rows(folder, "feed_entries"):
        if B.usable(r) and (paper := B.short_id(r["entry_id_full"])) in ids:
            latest[paper] = max(latest.get(paper, ((dt.datetime.min, 0), None)), ((r["fetched_at"], r["fetch_run_id"]), r), key=lambda x: x[0])
    windows = {(p, i): (" ".join(w), r["published"].date()) for p, (_, r) in latest.items() for i, w in enumerate(B.windows(r["summary"])) if has_letter(" ".join(w))}
    t = Tables(spark, folder)
    index = VersionedIndex(spark, scratch, [t.path("index_nodes")])
    missing = {tuple(r) for r in UK.rebuild_index(index, t.feed(), t.ledger(), DEFAULT_RUN).collect()}
    rows = index.read().collect()
    assert {(r["arxiv_id"], r["chunk_no"]): (r["text"], r["published_day"]) for r in rows} == windows and len(rows) == len(windows)
    left_out = ids - {p for p, _ in windows}
    assert missing == {(p, "not embedded" if p in latest else "not in feed") for p in left_out}


def test_rebuild_embeds_every_window_once(spark, data_dir, scratch):
    def counting_model():
        def embed(texts):
            with open(f"{scratch}/{uuid.uuid4().hex}.texts", "w") as calls:
                calls.write("x" * len(texts))
            return [[1.0] * 64 for _ in texts]

        return embed

    t, index = Tables(spark, f"{data_dir}/sf0.001"), VersionedIndex(spark, f"{scratch}/index")
    UK.rebuild_index(index, t.feed(), t.ledger(), DEFAULT_RUN, counting_model)
    assert sum(os.path.getsize(f"{scratch}/{name}") for name in os.listdir(scratch) if name.endswith(".texts")) == index.read().count() > 0


def test_default_embedding_is_computed_once_for_a_node(spark, data_dir):
    papers = Tables(spark, f"{data_dir}/sf0.001").feed().withColumn("arxiv_id", F.col("entry_id_full"))
    plan = build_nodes(papers, DEFAULT_RUN)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("md5(") == 1


def test_old_index_stays_until_the_new_one_is_published(spark, data_dir, scratch):
    path = Tables(spark, f"{data_dir}/sf0.001").path("index_nodes")
    index = VersionedIndex(spark, scratch, [path])
    before = index.read().count()
    version = index.write(index.read().limit(3))
    assert index.read().count() == before
    index.publish(version)
    assert index.read().count() == 3
    day = index.read().first()["published_day"]
    index.publish(index.write(index.read().limit(0)), [day])
    assert index.read().filter(F.col("published_day") == F.lit(day)).count() == 0
    assert VersionedIndex(spark, f"{scratch}/none").read().count() == 0


def test_second_repair_changes_nothing(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.01"
    t = Tables(spark, folder)
    stored = {r["node_id"]: (r["text"], r["vector"], r["published_day"]) for r in B.rows(folder, "index_nodes")}
    index, ledger = VersionedIndex(spark, f"{scratch}/index", [t.path("index_nodes")]), Ledger(spark, [], f"{scratch}/ledger")
    first = UK.repair_index(index, t.feed(), ledger, DEFAULT_RUN).collect()
    assert sum(r["dropped"] for r in first) == len(stored) - len(first) > 0 and all(r["ledger_added"] for r in first)
    contents, recorded = index.contents(), ledger.read().count()
    again = UK.repair_index(index, t.feed(), ledger, DEFAULT_RUN).collect()
    assert not any(r["dropped"] or r["ledger_added"] for r in again)
    assert {(r["node_id"], r["published_date"]) for r in again} == {(r["node_id"], r["published_date"]) for r in first}
    assert (index.contents(), ledger.read().count()) == (contents, recorded)
    assert {r["node_id"]: (r["text"], r["vector"], r["published_day"]) for r in index.read().collect()} == {r["node_id"]: stored[r["node_id"]] for r in first}


def test_repair_writes_only_days_with_a_change(spark, data_dir, scratch):
    t = Tables(spark, f"{data_dir}/sf0.001")
    index, ledger = VersionedIndex(spark, f"{scratch}/index", [t.path("index_nodes")]), Ledger(spark, [t.path("processed_ledger")], f"{scratch}/ledger")
    UK.repair_index(index, t.feed(), ledger, DEFAULT_RUN)
    days = index.contents().days
    copy = index.read().orderBy("published_day", "node_id").limit(1).withColumn("node_id", F.lit(10**9))
    day = copy.first()["published_day"]
    index.publish(index.write(index.read().filter(F.col("published_day") == F.lit(day)).unionByName(copy)), [day])
    UK.repair_index(index, t.feed(), ledger, DEFAULT_RUN)
    after = index.contents().days
    assert {d for d in after if after[d] != days.get(d)} == {day}
    assert all(os.path.isdir(f"{scratch}/index/nodes/version={v}/published_day={d}") for d, v in after.items())


def replay(folder: str) -> tuple[dict, dict]:
    """The daily job, run after run: the ledger it leaves and the counts of each run."""
    rows, ledger, counts = collections.defaultdict(list), {}, {}
    for r in B.rows(folder, "feed_entries"):
        rows[r["fetch_run_id"]].append(r)
    for run in sorted(B.rows(folder, "fetch_runs"), key=lambda r: (r["started_at"], r["run_id"])):
        end = run["started_at"].replace(microsecond=0)
        seen = [r for r in rows[run["run_id"]] if B.wanted(r["categories"]) and r["published"] and end - dt.timedelta(days=run["days_ago"]) <= r["published"] <= end]
        texts = collections.defaultdict(bool)
        for r in seen:
            if B.usable(r) and (paper := B.short_id(r["entry_id_full"])):
                texts[paper] |= has_letter(r["summary"])
        known = {p for p in texts if p in ledger}
        new = {p for p, ok in texts.items() if ok} - known
        ledger |= dict.fromkeys(new, (run["run_id"], end.isoformat()))
        if seen:
            counts[run["run_id"]] = (len(seen), len(known), len(new), len(texts) - len(known) - len(new))
    return ledger, counts


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_backfill_equals_a_run_by_run_replay_and_survives_a_stop(spark, data_dir, scratch, scale):
    t, paths = Tables(spark, f"{data_dir}/{scale}"), BF.BackfillPaths(f"{scratch}/ledger", f"{scratch}/index", f"{scratch}/stats")
    ledger, counts = replay(t.folder)
    BF.backfill(spark, t.feed(), t.fetch_runs(), paths, stop_before_ledger=True)
    assert Ledger(spark, [], paths.ledger).read().count() == 0
    sizes = []
    for _ in range(2):
        rows = BF.backfill(spark, t.feed(), t.fetch_runs(), paths).collect()
        assert {r["entry_id"]: (r["run_id"], r["processed_at"]) for r in rows} == ledger and len(rows) == len(ledger)
        written = Ledger(spark, [], paths.ledger).read().collect()
        assert sorted(tuple(r) for r in written) == sorted((p, at) for p, (_, at) in ledger.items())
        nodes = VectorIndex(spark, [], paths.index).read()
        assert {r[0] for r in nodes.select("arxiv_id").distinct().collect()} == set(ledger)
        sizes.append((nodes.count(), nodes.select("node_id").distinct().count()))
        stats = spark.read.parquet(paths.stats).collect()
        assert {r["run_id"]: (r["inspected"], r["known"], r["new"], r["failed"]) for r in stats} == counts and len(stats) == len(counts)
    assert sizes[0] == sizes[1] and sizes[0][0] == sizes[0][1]
