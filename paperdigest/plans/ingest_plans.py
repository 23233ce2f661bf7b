"""Ingest and index reports over a folder of landed tables.

Reports that only read return lazy DataFrames. Jobs that write (index append,
ledger append, the whole ingest) write into a fresh folder under the session's
checkpoint folder: the landed index and ledger are the read-only base, the
run's appends land beside them, and readers see both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import text as X
from ..operators import chunking as CH
from ..operators import embedding as EM
from ..operators import ingest as IN
from ..operators import ledger as LG
from ..operators import monitoring as MO
from ..params import DEFAULT_RUN, RunParams
from ..session import new_run_dir
from ..sources.store import Ledger, VectorIndex
from ..sources.tables import Tables
from .feed_plans import SHORT_ID_SQL, USABLE_SQL, WANTED_SQL, WINDOW_SQL, WS_SQL
from .ingest_job import IngestPaths, run_ingest


def _batch(t: Tables, run: RunParams) -> DataFrame:
    return IN.batch(t.feed(), run)


def new_papers(spark: SparkSession, folder: str, run: RunParams = DEFAULT_RUN) -> DataFrame:
    """Papers of the window that the processed ledger has not seen, latest record each."""
    t = Tables(spark, folder)
    papers = IN.new_papers(_batch(t, run), t.ledger(), ["title", "published", "fetch_run_id"])
    return papers.select("arxiv_id", "title", "published", "fetch_run_id")


# The batch of the default run and its new papers (latest record per id), in SQL.
BATCH_SQL = f"""
batch AS (
  SELECT *, {SHORT_ID_SQL} AS arxiv_id FROM feed_entries
  WHERE contains(entry_id_full, '/abs/') AND {USABLE_SQL} AND {WANTED_SQL} AND {WINDOW_SQL}
), fresh AS (
  SELECT * FROM batch WHERE arxiv_id NOT IN (SELECT entry_id FROM processed_ledger WHERE entry_id IS NOT NULL)
), papers AS (
  SELECT * FROM fresh QUALIFY row_number() OVER (PARTITION BY arxiv_id ORDER BY fetched_at DESC, fetch_run_id DESC) = 1
)"""

NEW_PAPERS_SQL = f"""
WITH {BATCH_SQL}
SELECT arxiv_id, title, published, fetch_run_id FROM papers
"""


def already_processed(spark: SparkSession, folder: str, run: RunParams = DEFAULT_RUN) -> DataFrame:
    """Window ids skipped because the ledger holds them, with batch row counts."""
    t = Tables(spark, folder)
    return IN.already_processed(_batch(t, run), t.ledger())


ALREADY_PROCESSED_SQL = f"""
WITH {BATCH_SQL}
SELECT b.arxiv_id, l.processed_at, count(*)::BIGINT AS batch_rows
FROM batch b JOIN processed_ledger l ON b.arxiv_id = l.entry_id
GROUP BY b.arxiv_id, l.processed_at
"""


def ingest_summary(spark: SparkSession, folder: str, run: RunParams = DEFAULT_RUN) -> DataFrame:
    """Counts of one ingest run: inspected, rejected, known, new."""
    t = Tables(spark, folder)
    return IN.ingest_summary(t.feed(), t.ledger(), run)


INGEST_SUMMARY_SQL = f"""
WITH i AS (
  SELECT {SHORT_ID_SQL} AS arxiv_id,
         (entry_id_full IS NULL OR summary IS NULL OR authors IS NULL) AS rejected
  FROM feed_entries WHERE {WANTED_SQL} AND {WINDOW_SQL}
)
SELECT count(*)::BIGINT AS inspected, count(*) FILTER (WHERE rejected)::BIGINT AS rejected,
       count(DISTINCT arxiv_id) FILTER (WHERE NOT rejected AND arxiv_id IN (SELECT entry_id FROM processed_ledger))::BIGINT AS known,
       count(DISTINCT arxiv_id) FILTER (WHERE NOT rejected AND arxiv_id NOT IN (SELECT entry_id FROM processed_ledger))::BIGINT AS new
FROM i
"""


def ledger_load(spark: SparkSession, folder: str) -> DataFrame:
    """The processed ledger with parsed processing times; an empty one is created when there is none."""
    ledger = Ledger(spark, [Tables(spark, folder).path("processed_ledger")], f"{new_run_dir(spark, 'ledger')}/ledger")
    ledger.create()
    return LG.with_parsed_times(ledger.read())


LEDGER_LOAD_SQL = r"""
SELECT entry_id, processed_at,
       CASE WHEN regexp_full_match(processed_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
            THEN TRY_CAST(processed_at AS TIMESTAMP) END AS processed_at_ts
FROM processed_ledger
"""


def metadata_projection(spark: SparkSession, folder: str, run: RunParams = DEFAULT_RUN) -> DataFrame:
    """Flat text metadata of every new paper."""
    t = Tables(spark, folder)
    return IN.metadata(IN.new_papers(_batch(t, run), t.ledger()))


METADATA_PROJECTION_SQL = f"""
WITH {BATCH_SQL}
SELECT arxiv_id, replace(summary, chr(10), ' ') AS text,
       struct_pack(arxiv_id := arxiv_id, title := title,
                   authors := coalesce(array_to_string(list_filter(list_transform(authors, lambda a: a.name), lambda x: x IS NOT NULL), ', '), ''),
                   published_date := strftime(published, '%Y-%m-%d %H:%M:%S'), pdf_url := pdf_url,
                   categories := coalesce(array_to_string(list_filter(categories, lambda x: x IS NOT NULL), ', '), '')) AS metadata
FROM papers
"""


def chunk_text(spark: SparkSession, folder: str, run: RunParams = DEFAULT_RUN) -> DataFrame:
    """Overlapping word windows of every new paper's text."""
    t = Tables(spark, folder)
    meta = IN.metadata(IN.new_papers(_batch(t, run), t.ledger()))
    return CH.word_windows(meta, "text", keep=["arxiv_id"])


# Words of a text: maximal runs of non-white-space, in SQL.
def _words_sql(text: str) -> str:
    return f"list_filter(regexp_split_to_array({text}, '{WS_SQL}+'), lambda w: w <> '')"


CHUNK_TEXT_SQL = f"""
WITH {BATCH_SQL}, w AS (
  SELECT arxiv_id, {_words_sql("replace(summary, chr(10), ' ')")} AS words FROM papers
), starts AS (
  SELECT arxiv_id, words, unnest(range(0, len(words), 170)) AS s FROM w WHERE len(words) > 0
)
SELECT arxiv_id, CAST(s // 170 AS INTEGER) AS chunk_no, array_to_string(words[s + 1 : s + 200], ' ') AS text,
       CAST(len(words[s + 1 : s + 200]) AS INTEGER) AS n_words
FROM starts WHERE s = 0 OR s + 30 < len(words)
"""


def embed_hash(spark: SparkSession, folder: str) -> DataFrame:
    """Default hashed embedding of every index node text."""
    nodes = Tables(spark, folder).index().select("node_id", "text")
    return EM.embed_hash(nodes, "text", "vector").select("node_id", "vector")


EMBED_HASH_SQL = """
WITH t AS (
  SELECT node_id, text, regexp_extract_all(lower(text), '[a-z]+') AS toks FROM index_nodes
), b AS (
  SELECT node_id, ('0x' || substring(md5(tok), 1, 6))::BIGINT % 64 AS bucket
  FROM (SELECT node_id, unnest(toks) AS tok FROM t)
), c AS (
  SELECT node_id, bucket, count(*)::DOUBLE AS n FROM b GROUP BY ALL
), nrm AS (
  SELECT node_id, sqrt(sum(n * n)) AS z FROM c GROUP BY node_id
), full_grid AS (
  SELECT t.node_id, g.bucket FROM t, range(64) g(bucket)
  WHERE t.node_id IN (SELECT node_id FROM nrm WHERE z > 0)
)
SELECT t.node_id,
       CASE WHEN nrm.z > 0 THEN (
         SELECT list(coalesce(c.n, 0) / nrm.z ORDER BY g.bucket)
         FROM range(64) g(bucket) LEFT JOIN c ON c.node_id = t.node_id AND c.bucket = g.bucket
       ) END AS vector
FROM t LEFT JOIN nrm ON nrm.node_id = t.node_id
"""


def _paths(spark: SparkSession, t: Tables, job: str) -> IngestPaths:
    root = new_run_dir(spark, job)
    return IngestPaths(
        feed=t.path("feed_entries"),
        ledger_paths=[t.path("processed_ledger")],
        index_paths=[t.path("index_nodes")],
        ledger_out=f"{root}/ledger",
        index_out=f"{root}/index",
        quarantine=f"{root}/quarantine",
        stats=f"{root}/stats",
    )


def index_append(spark: SparkSession, folder: str, run: RunParams = DEFAULT_RUN) -> DataFrame:
    """Run the ingest and return the index rows it appended."""
    t = Tables(spark, folder)
    paths = _paths(spark, t, "index-append")
    run_ingest(spark, paths, run)
    added = VectorIndex(spark, [], paths.index_out).read_written()
    return added.select("node_id", "arxiv_id", "chunk_no", "text", "vector", "published_day")


def ledger_append(spark: SparkSession, folder: str, run: RunParams = DEFAULT_RUN) -> DataFrame:
    """Run the ingest and return the whole ledger after it."""
    t = Tables(spark, folder)
    paths = _paths(spark, t, "ledger-append")
    run_ingest(spark, paths, run)
    return Ledger(spark, paths.ledger_paths, paths.ledger_out).read()


LEDGER_APPEND_SQL = f"""
WITH {BATCH_SQL}
SELECT entry_id, processed_at FROM processed_ledger
UNION ALL
SELECT arxiv_id, '2024-05-15T12:00:00' FROM papers WHERE regexp_matches(summary, '[A-Za-z]')
"""


def ingest_index_daily(spark: SparkSession, folder: str, run: RunParams = DEFAULT_RUN) -> DataFrame:
    """The whole ingest job; returns the ledger rows it added."""
    t = Tables(spark, folder)
    paths = _paths(spark, t, "ingest")
    run_ingest(spark, paths, run)
    return Ledger(spark, [], paths.ledger_out).read_written()


INGEST_INDEX_DAILY_SQL = f"""
WITH {BATCH_SQL}
SELECT arxiv_id AS entry_id, '2024-05-15T12:00:00' AS processed_at
FROM papers WHERE regexp_matches(summary, '[A-Za-z]')
"""


def ingest_rerun(spark: SparkSession, folder: str, run: RunParams = DEFAULT_RUN) -> DataFrame:
    """Run the ingest, restart it, then run it again; nothing is added twice.

    Run 1 is executed the hard way: it stops after its index write and before
    its ledger write, and is restarted; the restart must add no nodes and only
    the missing ledger rows, so run 1's counts are those of an uninterrupted
    run. Run 2 on the same outputs must add nothing.
    """
    t = Tables(spark, folder)
    paths = _paths(spark, t, "ingest-rerun")
    stopped = run_ingest(spark, paths, run, stop_before_ledger=True)
    resumed = run_ingest(spark, paths, run)
    again = run_ingest(spark, paths, run)
    stats = [
        (1, stopped.ids_added + resumed.ids_added, stopped.nodes_added + resumed.nodes_added),
        (2, again.ids_added, again.nodes_added),
    ]
    schema = T.StructType(
        [T.StructField("run_no", T.IntegerType()), T.StructField("new_ids", T.LongType()),
         T.StructField("nodes_added", T.LongType())]
    )
    return spark.createDataFrame(stats, schema)


# Word windows of the embeddable papers that the index does not hold yet, in SQL.
NEW_WINDOWS_SQL = f"""todo AS (
  SELECT arxiv_id, {_words_sql("replace(summary, chr(10), ' ')")} AS words FROM embeddable
  WHERE arxiv_id NOT IN (SELECT arxiv_id FROM index_nodes)
), starts AS (
  SELECT words, unnest(range(0, len(words), 170)) AS s FROM todo WHERE len(words) > 0
), windows AS (
  SELECT array_to_string(words[s + 1 : s + 200], ' ') AS text FROM starts WHERE s = 0 OR s + 30 < len(words)
)"""

INGEST_RERUN_SQL = f"""
WITH {BATCH_SQL}, embeddable AS (
  SELECT * FROM papers WHERE regexp_matches(summary, '[A-Za-z]')
), {NEW_WINDOWS_SQL}
SELECT 1 AS run_no, (SELECT count(*) FROM embeddable)::BIGINT AS new_ids,
       (SELECT count(*) FROM windows WHERE regexp_matches(text, '[A-Za-z]'))::BIGINT AS nodes_added
UNION ALL
SELECT 2, 0::BIGINT, 0::BIGINT
"""


def ingest_restart(spark: SparkSession, folder: str, run: RunParams = DEFAULT_RUN) -> DataFrame:
    """Stop the ingest between its index write and its ledger write, then run it again on what is left.

    One row per attempt: what it added, and what index and ledger hold after it.
    """
    t = Tables(spark, folder)
    paths = _paths(spark, t, "ingest-restart")
    attempts = []
    for attempt, stop in ((1, True), (2, False)):
        result = run_ingest(spark, paths, run, stop_before_ledger=stop)
        nodes = VectorIndex(spark, paths.index_paths, paths.index_out).read().count()
        recorded = Ledger(spark, paths.ledger_paths, paths.ledger_out).read().count()
        attempts.append((attempt, result.nodes_added, result.ids_added, nodes, recorded))
    return spark.createDataFrame(
        attempts, "attempt int, nodes_added long, ledger_added long, nodes_total long, ledger_total long"
    )


INGEST_RESTART_SQL = f"""
WITH {BATCH_SQL}, embeddable AS (
  SELECT * FROM papers WHERE regexp_matches(summary, '[A-Za-z]')
), {NEW_WINDOWS_SQL}, c AS (
  SELECT (SELECT count(*) FROM windows WHERE regexp_matches(text, '[A-Za-z]')) AS nodes,
         (SELECT count(*) FROM embeddable) AS ids,
         (SELECT count(*) FROM index_nodes) AS stored, (SELECT count(*) FROM processed_ledger) AS recorded
)
SELECT 1 AS attempt, nodes::BIGINT AS nodes_added, 0::BIGINT AS ledger_added,
       (stored + nodes)::BIGINT AS nodes_total, recorded::BIGINT AS ledger_total FROM c
UNION ALL
SELECT 2, 0::BIGINT, ids::BIGINT, (stored + nodes)::BIGINT, (recorded + ids)::BIGINT FROM c
"""


def index_retry_set(spark: SparkSession, folder: str, run: RunParams = DEFAULT_RUN) -> DataFrame:
    """New papers without embeddable text; they stay out of the ledger."""
    t = Tables(spark, folder)
    return IN.retry_set(IN.new_papers(_batch(t, run), t.ledger(), ["summary"]))


INDEX_RETRY_SET_SQL = f"""
WITH {BATCH_SQL}
SELECT arxiv_id, 'no_text' AS reason FROM papers WHERE NOT regexp_matches(summary, '[A-Za-z]')
"""


def index_summary(spark: SparkSession, folder: str, run: RunParams = DEFAULT_RUN) -> DataFrame:
    """Counts of one index run: papers offered, indexed, failed, nodes written.

    Nodes are the embeddable windows of papers that the index does not hold
    yet, which is what the ingest appends.
    """
    t = Tables(spark, folder)
    papers = IN.new_papers(_batch(t, run), t.ledger(), ["summary"])
    embeddable = IN.indexable(papers)
    missing = embeddable.join(IN.indexed_ids(t.index(), embeddable), "arxiv_id", "left_anti")
    nodes = CH.word_windows(missing, "summary", keep=["arxiv_id"]).filter(X.has_ascii_letter("text"))
    ok = X.has_ascii_letter("summary")
    return papers.agg(
        F.count(F.lit(1)).cast("long").alias("total"),
        F.count_if(ok).cast("long").alias("indexed"),
        F.count_if(~ok).cast("long").alias("failed"),
    ).withColumn("nodes", nodes.agg(F.count(F.lit(1)).cast("long")).scalar())


INDEX_SUMMARY_SQL = f"""
WITH {BATCH_SQL}, embeddable AS (
  SELECT * FROM papers WHERE regexp_matches(summary, '[A-Za-z]')
), {NEW_WINDOWS_SQL}
SELECT (SELECT count(*) FROM papers)::BIGINT AS total, (SELECT count(*) FROM embeddable)::BIGINT AS indexed,
       ((SELECT count(*) FROM papers) - (SELECT count(*) FROM embeddable))::BIGINT AS failed,
       (SELECT count(*) FROM windows WHERE regexp_matches(text, '[A-Za-z]'))::BIGINT AS nodes
"""


def index_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """(paper, chunk) pairs stored in the index more than once."""
    return MO.index_duplicates(Tables(spark, folder).index())


INDEX_DUPLICATES_SQL = """
SELECT arxiv_id, chunk_no, count(*)::BIGINT AS copies, count(DISTINCT text) <= 1 AS same_text, min(node_id) AS first_node_id
FROM index_nodes GROUP BY arxiv_id, chunk_no HAVING count(*) > 1
"""


def ledger_index_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Ids present in only one of the index and the ledger."""
    t = Tables(spark, folder)
    return MO.ledger_index_reconcile(t.index(), t.ledger())


LEDGER_INDEX_RECONCILE_SQL = """
WITH i AS (SELECT arxiv_id, count(*) AS nodes FROM index_nodes GROUP BY arxiv_id),
l AS (SELECT DISTINCT entry_id FROM processed_ledger)
SELECT coalesce(i.arxiv_id, l.entry_id) AS arxiv_id,
       CASE WHEN i.arxiv_id IS NULL THEN 'ledger_only' ELSE 'index_only' END AS side,
       coalesce(i.nodes, 0)::BIGINT AS nodes
FROM i FULL OUTER JOIN l ON i.arxiv_id = l.entry_id
WHERE i.arxiv_id IS NULL OR l.entry_id IS NULL
"""


def author_papers(spark: SparkSession, folder: str) -> DataFrame:
    """Per author name, distinct indexed papers and first and last day."""
    return MO.author_papers(Tables(spark, folder).index())



AUTHOR_PAPERS_SQL = f"""
WITH names AS (
  SELECT arxiv_id, published_day, regexp_replace(a, '^{WS_SQL}+|{WS_SQL}+$', '', 'g') AS author
  FROM index_nodes, unnest(string_split(metadata.authors, ', ')) AS t(a)
)
SELECT author, count(DISTINCT arxiv_id)::BIGINT AS papers, min(published_day) AS first_day,
       max(published_day) AS last_day
FROM names WHERE author <> '' GROUP BY author
"""