"""Edge cases on small rows built here, including odd rows (nulls, repeats, ties)."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from paperdigest.functions import text as X
from paperdigest.operators import chunking as CH
from paperdigest.operators import contexts as CX
from paperdigest.operators import feed as FD
from paperdigest.operators import ingest as IN
from paperdigest.operators import ledger as LG
from paperdigest.operators import outputs as OU
from paperdigest.operators import retrieval as R
from paperdigest.operators import translation as TR
from paperdigest.params import RunParams
from paperdigest.plans.daily import nearest_of_day
from paperdigest.plans.ingest_job import IngestPaths, run_ingest
from paperdigest.sources import posts as PS
from paperdigest.sources import schemas as S
from paperdigest.sources.tables import SchemaMismatch, Tables, read_declared, read_optional

RUN = RunParams(dt.datetime(2024, 5, 15, 12), 7)
T0 = dt.datetime(2024, 5, 14, 9)


def feed_row(url, summary="Some words here.", published=T0, fetched=T0, run_id=1, cats=("cs.LG",),
             authors=(("A One",),), title="A title"):
    return {
        "entry_id_full": url, "title": title,
        "authors": None if authors is None else [{"name": a[0]} for a in authors],
        "summary": summary, "published": published, "updated": published, "pdf_url": "http://x/pdf",
        "categories": None if cats is None else list(cats), "primary_category": "cs.LG",
        "fetch_run_id": run_id, "fetched_at": fetched,
    }


def feed_df(spark, rows):
    return spark.createDataFrame(rows, S.FEED_SCHEMA)


def write_feed(spark, folder, rows):
    feed_df(spark, rows).write.mode("overwrite").parquet(f"{folder}/feed_entries.parquet")


def test_declared_schema_rejects_missing_and_mistyped_columns(spark, scratch):
    pq.write_table(pa.table({"entry_id": ["a"]}), f"{scratch}/only_id.parquet")
    with pytest.raises(SchemaMismatch, match="missing column processed_at"):
        read_declared(spark, f"{scratch}/only_id.parquet", S.LEDGER_SCHEMA)
    pq.write_table(pa.table({"entry_id": [1], "processed_at": ["x"]}), f"{scratch}/typed.parquet")
    with pytest.raises(SchemaMismatch, match="entry_id is bigint"):
        read_declared(spark, f"{scratch}/typed.parquet", S.LEDGER_SCHEMA)


def test_missing_ledger_reads_empty_but_a_broken_one_fails(spark, scratch):
    assert read_optional(spark, f"{scratch}/nowhere.parquet", S.LEDGER_SCHEMA).count() == 0
    os.makedirs(f"{scratch}/broken.parquet")
    with open(f"{scratch}/broken.parquet/part-0.parquet", "w") as fh:
        fh.write("not parquet")
    with pytest.raises(Exception):
        read_optional(spark, f"{scratch}/broken.parquet", S.LEDGER_SCHEMA).collect()


def test_short_id_base_and_version(spark):
    df = spark.createDataFrame(
        [("http://x/abs/2405.0000001v2",), ("http://x/abs/a/abs/2405.1v1",), ("no-id",), (None,), ("http://x/abs/2405.1",)],
        "u string",
    )
    got = df.select(X.short_id("u").alias("a")).select("a", X.base_id("a").alias("b"), X.version("a").alias("v")).collect()
    assert [tuple(r) for r in got] == [
        ("2405.0000001v2", "2405.0000001", 2), ("2405.1v1", "2405.1", 1), (None, None, None),
        (None, None, None), ("2405.1", "2405.1", None),
    ]


def test_category_match_is_exact_and_null_safe(spark):
    rows = [feed_row("u1", cats=(" CS.AI", "math.CO")), feed_row("u2", cats=None), feed_row("u3", cats=("cs.AI", None, "cs.AI", "stat.ML")),
            feed_row("u4", cats=())]
    got = {r["entry_id_full"]: r["n"] for r in feed_df(spark, rows).select("entry_id_full", X.n_wanted().alias("n")).collect()}
    wanted = {r["entry_id_full"] for r in FD.wanted(feed_df(spark, rows)).collect()}
    assert got == {"u1": 0, "u2": 0, "u3": 2, "u4": 0}
    assert wanted == {"u3"}


def test_reject_reason_order_and_partition(spark):
    rows = [feed_row(None, summary=None), feed_row("u2", published=None, summary=None), feed_row("u3", summary=None),
            feed_row("u4", authors=None), feed_row("u5", authors=((None,),)), feed_row("u6", summary="")]
    good, bad = FD.split_rejects(feed_df(spark, rows))
    assert {r["entry_id_full"]: r["reason"] for r in bad.collect()} == {
        None: "entry_id", "u2": "published", "u3": "summary", "u4": "authors"}
    assert {r["entry_id_full"] for r in good.collect()} == {"u5", "u6"}


def test_window_ends_are_inclusive_at_second_precision(spark):
    rows = [feed_row("a", published=dt.datetime(2024, 5, 8, 12)), feed_row("b", published=dt.datetime(2024, 5, 15, 12)),
            feed_row("c", published=dt.datetime(2024, 5, 8, 11, 59, 59, 999999)),
            feed_row("d", published=dt.datetime(2024, 5, 15, 12, 0, 0, 1)), feed_row("e", published=None)]
    assert {r["entry_id_full"] for r in FD.in_window(feed_df(spark, rows), RUN).collect()} == {"a", "b"}


def test_in_batch_duplicates_keep_latest_fetch_and_ledger_is_exact(spark):
    rows = [
        feed_row("http://x/abs/1v1", title="old", fetched=T0, run_id=5),
        feed_row("http://x/abs/1v1", title="new", fetched=T0 + dt.timedelta(hours=1), run_id=2),
        feed_row("http://x/abs/1v1", title="newer-run", fetched=T0 + dt.timedelta(hours=1), run_id=3),
        feed_row("http://x/abs/2v1"), feed_row("http://x/abs/2v1"), feed_row("http://x/abs/3V1"),
    ]
    ledger = spark.createDataFrame([("2v1", "2024-01-01T00:00:00"), ("3v1", "2024-01-01T00:00:00")], S.LEDGER_SCHEMA)
    batch = IN.batch(feed_df(spark, rows), RUN)
    new = {r["arxiv_id"]: r["title"] for r in IN.new_papers(batch, ledger).collect()}
    assert new == {"1v1": "newer-run", "3V1": "A title"}
    known = [tuple(r) for r in IN.already_processed(batch, ledger).collect()]
    assert known == [("2v1", "2024-01-01T00:00:00", 2)]


@pytest.mark.parametrize("n", [0, 1, 20, 21, 100])
def test_chunk_assignment_blocks_of_twenty(spark, n):
    ranked = spark.range(1, n + 1).select(F.col("id").cast("int").alias("rank"))
    got = [r["chunk_id"] for r in CX.assign_chunks(ranked).orderBy("rank").collect()]
    assert got == [(i - 1) // 20 for i in range(1, n + 1)]
    assert len(set(got)) == (n + 19) // 20


@pytest.mark.parametrize("n_words", [0, 1, 30, 31, 200, 201, 371, 372, 1000])
def test_word_windows_cover_every_word(spark, n_words):
    text = " ".join(f"w{i}" for i in range(n_words)) + "\n "
    df = spark.createDataFrame([("p", text)], "arxiv_id string, text string")
    got = CH.word_windows(df, "text", keep=["arxiv_id"]).orderBy("chunk_no").collect()
    words = text.split()
    expected, s = [], 0
    while words and (s == 0 or s + 30 < len(words)):
        expected.append(" ".join(words[s : s + 200]))
        s += 170
    assert [r["text"] for r in got] == expected
    covered = set()
    for r in got:
        covered.update(r["text"].split())
    assert covered == set(words)


def test_distance_ties_break_by_node_id_and_empty_day_gives_nothing(spark):
    v = [0.125] * 64
    index = spark.createDataFrame(
        [(3, "c", v, dt.date(2024, 5, 14)), (1, "a", v, dt.date(2024, 5, 14)), (2, "b", [0.0] * 64, dt.date(2024, 5, 14)),
         (4, "d", None, dt.date(2024, 5, 14)), (5, "e", [1.0] * 3, dt.date(2024, 5, 14))],
        "node_id long, arxiv_id string, vector array<float>, published_day date",
    )
    query = spark.createDataFrame([(v,)], "_q array<float>")
    got = [(r["rank"], r["node_id"]) for r in R.topk(index, query, 10, day=dt.date(2024, 5, 14)).collect()]
    assert got == [(1, 1), (2, 3), (3, 2)]
    assert R.topk(index, query, 10, day=dt.date(2024, 5, 13)).count() == 0


def test_markers_and_citations(spark):
    # Model answers made up for the test.
    texts = [
        (1, "pre <<<POST_START>>>\n body [arXiv:2405.12345v1] \n<<<POST_END>>> post [arXiv:2405.12345v1]"),
        (2, "  no markers [arXiv:2404.123] [arxiv:2404.12345]\n"),
        (3, "<<<POST_START>>>first<<<POST_END>>><<<POST_START>>>second<<<POST_END>>>"),
        (4, "<<<POST_START>>><<<POST_END>>> [arXiv:2405.00001] [arXiv:2405.00001-x_y]"),
        (5, "<<<POST_START>>> only start"),
        (6, None),
        (7, "[arXiv:２４０５.１２３４]"),
    ]
    df = spark.createDataFrame(
        [(i, 1, dt.date(2024, 5, 15), "reduce", None, "m", T0, t) for i, t in texts], S.OUTPUTS_SCHEMA
    )
    got = {r["output_id"]: (r["matched"], r["body"]) for r in OU.extract_posts(df).collect()}
    assert got == {1: (True, "body [arXiv:2405.12345v1]"), 2: (False, "no markers [arXiv:2404.123] [arxiv:2404.12345]"),
                   3: (True, "first"), 4: (True, ""), 5: (False, "<<<POST_START>>> only start"), 6: (False, None),
                   7: (False, "[arXiv:２４０５.１２３４]")}
    ids = {r["output_id"]: r["ids"] for r in OU.citation_lists(df).collect()}
    assert ids[1] == ["2405.12345v1"] and ids[2] == [] and ids[6] == []
    assert ids[4] == ["2405.00001", "2405.00001-x_y"]
    assert ids[7] == ["２４０５.１２３４"]
    missing = {r["output_id"]: (r["has_start"], r["has_end"]) for r in OU.missing_markers(df).collect()}
    assert missing == {2: (False, False), 5: (True, False), 6: (False, False), 7: (False, False)}


def test_strip_is_unicode_aware_and_idempotent(spark):
    s = " 　\t x   y\n "
    df = spark.createDataFrame([(s,), ("",), (None,)], "t string")
    once = [r[0] for r in df.select(X.strip("t")).collect()]
    assert once == [s.strip(), "", None]
    twice = [r[0] for r in df.select(X.strip(X.strip("t"))).collect()]
    assert twice == once


def test_sentence_round_trip_keeps_layout(spark):
    body = "# Title\n\nFirst one. Second!  Third?\nNo break.here\n\n  trailing   \n\n"
    df = spark.createDataFrame([(1, body)], "output_id long, body string")
    sents = TR.split_sentences(df).orderBy("line_no", "sent_no").collect()
    assert [(r["line_no"], r["sent_no"], r["sentence"]) for r in sents] == [
        (0, 0, "# Title"), (1, 0, ""), (2, 0, "First one."), (2, 1, "Second!"), (2, 2, "Third?"),
        (3, 0, "No break.here"), (4, 0, ""), (5, 0, "trailing"), (6, 0, ""), (7, 0, ""),
    ]
    text = TR.reassemble(TR.split_sentences(df)).collect()[0]["text"]
    assert text == "# Title\n\nFirst one. Second! Third?\nNo break.here\n\ntrailing\n\n"


def test_template_fill_keeps_braces_dollars_and_backslashes(spark):
    ctx = r"a {x} $1 \1 \\ {context_str}"
    df = spark.createDataFrame([(ctx,)], "c string")
    got = df.select(CX.fill_template("<{context_str}>", F.col("c"))).collect()[0][0]
    assert got == "<" + ctx + ">"


def test_glossary_translation_is_exact_token_lookup(spark):
    glossary = spark.createDataFrame(
        [("the", "tr", "bu"), ("the", "tr", "bu"), ("and", "tr", "ve"), ("the", "fr", "le")], S.GLOSSARY_SCHEMA
    )
    texts = spark.createDataFrame([(1, "the cat and The dog  the,\n  and  ")], "output_id long, body string")
    got = TR.translate_glossary(texts, glossary).collect()[0]
    assert (got["lang"], got["text"]) == ("tr", "bu cat ve The dog  the,\nve")


def _paths(folder, out):
    return IngestPaths(
        feed=f"{folder}/feed_entries.parquet", ledger_paths=[f"{folder}/processed_ledger.parquet"],
        index_paths=[f"{folder}/index_nodes.parquet"], ledger_out=f"{out}/ledger", index_out=f"{out}/index",
        quarantine=f"{out}/quarantine", stats=f"{out}/stats",
    )


def test_ingest_restart_after_index_write_adds_only_ledger_rows(spark, scratch):
    rows = [feed_row(f"http://x/abs/{i}v1", summary=" ".join(["alpha beta"] * (50 * i + 1))) for i in range(1, 6)]
    rows.append(feed_row("http://x/abs/9v1", summary="123 456 !!"))
    rows.append(feed_row(None))
    write_feed(spark, scratch, rows)
    out = f"{scratch}/out"
    paths = _paths(scratch, out)
    first = run_ingest(spark, paths, RUN, stop_before_ledger=True)
    assert first.nodes_added > 0 and first.ids_added == 0
    second = run_ingest(spark, paths, RUN)
    assert second.nodes_added == 0
    assert second.ids_added == 5
    third = run_ingest(spark, paths, RUN)
    assert (third.nodes_added, third.ids_added) == (0, 0)
    ledger = {r["entry_id"] for r in spark.read.parquet(f"{out}/ledger").collect()}
    assert ledger == {f"{i}v1" for i in range(1, 6)}
    index = spark.read.parquet(f"{out}/index")
    assert index.groupBy("arxiv_id", "chunk_no").count().filter("count > 1").count() == 0
    ids = [r[0] for r in index.select("node_id").collect()]
    assert sorted(ids) == list(range(1, len(ids) + 1))
    assert spark.read.parquet(f"{out}/quarantine").count() == 1  # once, not once per run


def test_post_sink_rerun_replaces_only_its_own_date(spark, scratch):
    def rendered(rows):
        return spark.createDataFrame(rows, "run_date date, lang string, file_name string, file_text string")

    d1, d2 = dt.date(2024, 5, 14), dt.date(2024, 5, 15)
    PS.write_posts(rendered([(d1, "en", "EN_post_2024-05-14.md", "one"), (d2, "en", "EN_post_2024-05-15.md", "two")]),
                   scratch).count()
    PS.write_posts(rendered([(d2, "en", "EN_post_2024-05-15.md", "two again ç")]), scratch).count()
    got = {(r["run_date"], r["file_name"]): r["content"] for r in PS.read_posts(spark, scratch).collect()}
    assert got == {(d1, "EN_post_2024-05-14.md"): "one", (d2, "EN_post_2024-05-15.md"): "two again ç"}


def test_global_positions_are_a_permutation_in_sort_order(spark):
    df = spark.range(0, 5000, numPartitions=7).select((F.col("id") % 13).alias("k"), "id").repartition(5)
    ordered = df.orderBy(F.col("k").desc(), "id")
    got = FD.global_positions(ordered, "pos").orderBy("pos").collect()
    assert [r["pos"] for r in got] == list(range(1, 5001))
    keys = [(-r["k"], r["id"]) for r in got]
    assert keys == sorted(keys)


def test_missing_ledger_table_counts_as_empty(spark, scratch):
    write_feed(spark, scratch, [feed_row("http://x/abs/7v1")])
    t = Tables(spark, scratch)
    assert t.ledger().count() == 0
    assert [r["arxiv_id"] for r in IN.new_papers(IN.batch(t.feed(), RUN), t.ledger()).collect()] == ["7v1"]


def test_repeated_count_counts_each_repeated_id_once(spark):
    from paperdigest.operators.outputs import repeated_count

    rows = [([],), (["a"],), (["a", "a"],), (["b", "a", "a", "c", "b", "a"],), (["x", "y", "z"],)]
    df = spark.createDataFrame(rows, "ids array<string>")
    got = [r[0] for r in df.select(repeated_count(F.col("ids"))).collect()]
    assert got == [0, 0, 1, 2, 0]


def test_glossary_translation_keeps_layout_and_unknown_words(spark):
    glossary = spark.createDataFrame(
        [("the", "tr", "bu"), ("the", "tr", "bu"), ("and", "tr", "ve"), ("the", "fr", "le")], S.GLOSSARY_SCHEMA
    )
    texts = spark.createDataFrame(
        [(1, "the cat and The dog  the,\n  and  "), (2, ""), (3, "\n\nthe\n"), (3, "\n\nthe\n"), (4, "none")], "output_id long, body string"
    )
    got = sorted((r["output_id"], r["text"]) for r in TR.translate_glossary(texts, glossary).collect())
    assert got == [(1, "bu cat ve The dog  the,\nve"), (2, ""), (3, "\n\nbu\n"), (3, "\n\nbu\n"), (4, "none")]


def _recording_model(log):
    """A model that notes every text it is asked for and answers in capitals."""

    def factory():
        def model(texts):
            with open(log, "a") as f:
                f.writelines(f"{t}\n" for t in texts)
            return [t.upper() for t in texts]

        return model

    return factory


def test_models_are_asked_once_per_item(spark, scratch):
    from paperdigest.operators.summarize import complete, reduce_posts

    prompts = spark.createDataFrame([(1, 0, "see [arxiv:1]"), (1, 1, "none")], "report_run_id long, chunk_id int, prompt string")
    answers = complete(prompts, _recording_model(f"{scratch}-prompts"), out_col="text")
    assert reduce_posts(answers).count() == 1 and answers.count() == 2
    assert sorted(open(f"{scratch}-prompts").read().splitlines()) == ["none", "see [arxiv:1]"]

    texts = spark.createDataFrame([(1, "One. Two.\n\nOne."), (2, "Two.")], "output_id long, body string")
    got = TR.translate_with_model(texts, _recording_model(f"{scratch}-sentences"))
    assert sorted((r["output_id"], r["text"], r["ok"]) for r in got.collect()) == [(1, "ONE. TWO.\n\nONE.", True), (2, "TWO.", True)]
    assert sorted(open(f"{scratch}-sentences").read().splitlines()) == ["One.", "Two."]


def test_a_second_ingest_run_leaves_each_reject_once(spark, scratch):
    write_feed(spark, scratch, [feed_row("http://x/abs/1v1", summary="alpha"), feed_row(None), feed_row(None, summary="other")])
    paths = _paths(scratch, f"{scratch}/out")
    assert run_ingest(spark, paths, RUN).ids_added == 1
    assert run_ingest(spark, paths, RUN).ids_added == 0
    assert spark.read.parquet(paths.quarantine).count() == 2


def test_ledger_is_created_empty_and_never_replaced(spark, scratch):
    from paperdigest.sources.store import Ledger

    ledger = Ledger(spark, [], f"{scratch}/ledger")
    ledger.create()
    assert spark.read.parquet(f"{scratch}/ledger").count() == 0
    ledger.append(spark.createDataFrame([("a", "2024-05-09")], S.LEDGER_SCHEMA))
    ledger.create()
    assert ledger.read().count() == 1


def test_ingest_writes_ingest_and_index_counts(spark, scratch):
    rows = [feed_row(f"http://x/abs/{i}v1", summary=" ".join(["alpha beta"] * (100 * i))) for i in range(1, 4)]
    rows.append(feed_row("http://x/abs/1v1", summary="alpha"))  # a second record of a paper
    rows.append(feed_row("http://x/abs/8v1", summary="123 456 !!"))  # nothing to embed
    rows.append(feed_row(None))  # unusable
    write_feed(spark, scratch, rows)
    paths = _paths(scratch, f"{scratch}/out")
    result = run_ingest(spark, paths, RUN)
    stats = spark.read.json(paths.stats).collect()
    assert len(stats) == 1
    s = stats[0].asDict()
    assert (s["inspected"], s["rejected"], s["known"], s["new"]) == (6, 1, 0, 4)
    assert (s["papers"], s["indexed"], s["failed"]) == (4, 3, 1)
    assert s["nodes"] == result.nodes_added and s["ledger_rows"] == result.ids_added == 3


def test_index_duplicates_compare_texts_exactly(spark):
    from paperdigest.operators.monitoring import index_duplicates

    rows = [
        (1, "a", 0, "same words"), (2, "a", 0, "same words"),            # equal copies
        (3, "b", 0, "first text"), (4, "b", 0, "first text "),           # differ by one space
        (5, "c", 1, "only once"),                                        # not a duplicate
        (6, "d", 0, None), (7, "d", 0, None),                            # both texts missing
        (8, "e", 2, "x"), (9, "e", 2, None), (10, "e", 2, "x"),          # one copy without text
    ]
    df = spark.createDataFrame(rows, "node_id long, arxiv_id string, chunk_no int, text string")
    got = {(r["arxiv_id"], r["chunk_no"]): (r["copies"], r["same_text"], r["first_node_id"])
           for r in index_duplicates(df).collect()}
    assert got == {("a", 0): (2, True, 1), ("b", 0): (2, False, 3), ("d", 0): (2, True, 6), ("e", 2): (3, False, 8)}


def test_a_paper_like_the_question_comes_first_whatever_vectors_are_stored(spark):
    day = dt.date(2024, 5, 14)
    texts = ["graph models for proteins", "how do robots learn to walk", "walk the dog"]
    rows = [(i, f"p{i}", t, None, [float(i == 1)] * 64, day) for i, t in enumerate(texts)] + [(9, "p9", texts[1], None, [0.0] * 64, dt.date(2024, 5, 13))]
    index = spark.createDataFrame(rows, "node_id long, arxiv_id string, text string, metadata struct<title: string>, vector array<float>, published_day date")
    question = spark.createDataFrame([(" How do robots learn to walk?",)], "query_text string")

    def by_length():
        return lambda batch: [[float(len(t.strip(" ?")))] * 64 for t in batch]

    for model in (None, by_length):
        top = nearest_of_day(index, question, day, model).collect()
        assert [r["node_id"] for r in top][0] == 1 and top[0]["distance"] == 0 and len(top) == 3


def test_a_final_newline_belongs_to_id_and_time(spark):
    row = spark.createDataFrame([("2405.00001v2\n", "2024-05-15T12:00:00\n")], "arxiv_id string, processed_at string")
    got = LG.with_parsed_times(row.withColumnRenamed("arxiv_id", "entry_id")).first()
    assert got["processed_at_ts"] is None
    assert row.select(X.base_id(), X.version()).first()[:] == ("2405.00001v2\n", None)
