"""Ingest cases that once lost or repeated papers, on small built tables."""

from __future__ import annotations

import datetime as dt

from paperdigest.operators.ingest import indexed_ids
from paperdigest.params import DISCLAIMERS, MAP_PROMPT_TEMPLATE, POST_END, POST_START, REDUCE_PROMPT_TEMPLATE, RunParams
from paperdigest.plans.ingest_job import build_nodes
from paperdigest.sources.posts import read_posts


def test_paper_indexed_under_another_day_is_known(spark):
    index = spark.createDataFrame([("2405.0000001v1", dt.date(2024, 3, 1))], "arxiv_id string, published_day date")
    papers = spark.createDataFrame([("2405.0000001v1", dt.datetime(2024, 5, 9))], "arxiv_id string, published timestamp_ntz")
    assert [r[0] for r in indexed_ids(index, papers).collect()] == ["2405.0000001v1"]


def test_paper_with_a_failed_window_is_held_back_whole(spark):
    def model():
        def embed(texts):
            if any("unreadable" in t for t in texts):
                raise ValueError("cannot embed")
            return [[1.0, 0.0] for _ in texts]

        return embed

    summaries = {"good": " ".join(["word"] * 500), "bad": " ".join(["word"] * 250 + ["unreadable"] + ["word"] * 250)}
    papers = spark.createDataFrame(
        [(i, "t", [("A",)], s, dt.datetime(2024, 5, 9), "u", ["cs.AI"]) for i, s in summaries.items()],
        "arxiv_id string, title string, authors array<struct<name:string>>, summary string, published timestamp_ntz, pdf_url string, categories array<string>",
    )
    assert {r["arxiv_id"] for r in build_nodes(papers, RunParams(), model).collect()} == {"good"}


def test_no_posts_read_back_as_no_rows(spark, scratch):
    assert read_posts(spark, f"{scratch}/none").count() == 0


def test_prompts_ask_for_what_later_steps_need():
    assert "[arXiv:" in MAP_PROMPT_TEMPLATE and "{context_str}" in MAP_PROMPT_TEMPLATE
    assert all(x in REDUCE_PROMPT_TEMPLATE for x in ("[arXiv:", "at least three", POST_START, POST_END, "{context_str}"))
    assert set(DISCLAIMERS) == {"en", "tr"}
