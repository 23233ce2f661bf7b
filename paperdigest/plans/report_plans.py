"""Report reports: contexts, model answers, citations, translation and posts.

Each function takes a SparkSession and the folder holding the tables. The
report day is 2024-05-14 and the query is stored query 1 unless given.
``*_SQL`` constants state results in SQL over views named after the tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import contexts as CX
from ..operators import monitoring as MO
from ..operators import outputs as OU
from ..operators import render as RD
from ..operators import retrieval as R
from ..operators import summarize as SU
from ..operators import translation as TR
from ..params import DISCLAIMERS, FILE_PREFIXES, FOOTER_LABELS
from ..params import CHUNK_SIZE, CONTEXT_BUDGET_CHARS, MAP_ITEM_SEPARATOR, MAP_PROMPT_TEMPLATE, MAP_REDUCE_K, REDUCE_PROMPT_TEMPLATE, REPORT_K_DAY
from ..session import new_run_dir, write_once
from ..sources import posts as PS
from ..sources.tables import Tables
from .retrieval_plans import QUERY_ID, REPORT_DAY, _SQ_L2

# The day's top 100 for query 1 with chunk numbers, in SQL.
TOP100_SQL = f"""
top AS (
  SELECT n.node_id, n.arxiv_id, n.text, n.metadata, n.vector, {_SQ_L2} AS distance
  FROM index_nodes n, retrieval_queries q
  WHERE q.query_id = 1 AND len(n.vector) = 64 AND n.published_day = DATE '2024-05-14'
  QUALIFY row_number() OVER (ORDER BY distance, node_id) <= 100
), ranked AS (
  SELECT *, CAST(row_number() OVER (ORDER BY distance, node_id) AS INTEGER) AS rank FROM top
), chunked AS (
  SELECT *, CAST(floor((rank - 1) / 20) AS INTEGER) AS chunk_id FROM ranked
)"""

# Latest map answer per (report_run_id, chunk_id), in SQL.
LATEST_MAP_SQL = """
maps AS (
  SELECT * FROM llm_outputs WHERE stage = 'map'
  QUALIFY row_number() OVER (PARTITION BY report_run_id, chunk_id ORDER BY created_at DESC, output_id DESC) = 1
)"""

MARKER_RE = "(?s)<<<POST_START>>>(.*?)<<<POST_END>>>"
CITE_RE = r"\[arXiv:(\p{Nd}{4}\.\p{Nd}{4,}[\p{L}\p{Nd}_\-]*)\]"
WS_RE = r"[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def sql_text(value: str) -> str:
    """``value`` as a SQL string literal (quotes doubled; backslashes stay literal)."""
    return "'" + value.replace("'", "''") + "'"


def _filled_sql(template: str) -> tuple[str, str]:
    head, _, tail = template.partition("{context_str}")
    return sql_text(head), sql_text(tail)


BODY_SQL = (
    f"regexp_replace(CASE WHEN regexp_matches(text, '{MARKER_RE}') THEN regexp_extract(text, '{MARKER_RE}', 1) "
    f"ELSE text END, '^{WS_RE}+|{WS_RE}+$', '', 'g')"
)


def _ranked_chunks(t: Tables, query_id: int, day: dt.date, k: int = MAP_REDUCE_K) -> DataFrame:
    top = R.topk_nodes(t.index(), R.query_row(t.queries(), query_id), k, day=day, extra=["text", "metadata", "vector"])
    return CX.assign_chunks(top, CHUNK_SIZE)


def chunk_assign(spark: SparkSession, folder: str, query_id: int = QUERY_ID, day: dt.date = REPORT_DAY) -> DataFrame:
    """The day's top 100 nodes cut into consecutive blocks of 20."""
    return _ranked_chunks(Tables(spark, folder), query_id, day).select("rank", "node_id", "arxiv_id", "chunk_id")


CHUNK_ASSIGN_SQL = f"""
WITH {TOP100_SQL}
SELECT rank, node_id, arxiv_id, chunk_id FROM chunked
"""


def context_pack(spark: SparkSession, folder: str, query_id: int = QUERY_ID, day: dt.date = REPORT_DAY,
                 budget: int = CONTEXT_BUDGET_CHARS) -> DataFrame:
    """Ranked node texts (top 20 of the day) packed into contexts under a character budget."""
    t = Tables(spark, folder)
    top = R.topk_nodes(t.index(), R.query_row(t.queries(), query_id), REPORT_K_DAY, day=day, extra=["text"])
    return CX.pack_contexts(top, budget).select("rank", "node_id", "cum_chars", "context_no")


CONTEXT_PACK_SQL = f"""
WITH d AS (
  SELECT n.node_id, n.text, {_SQ_L2} AS distance
  FROM index_nodes n, retrieval_queries q
  WHERE q.query_id = 1 AND len(n.vector) = 64 AND n.published_day = DATE '2024-05-14'
  QUALIFY row_number() OVER (ORDER BY distance, node_id) <= 20
), r AS (
  SELECT *, CAST(row_number() OVER (ORDER BY distance, node_id) AS INTEGER) AS rank FROM d
), c AS (
  SELECT rank, node_id, CAST(sum(coalesce(length(text), 0)) OVER (ORDER BY rank) AS BIGINT) AS cum_chars FROM r
)
SELECT rank, node_id, cum_chars,
       CAST(CASE WHEN cum_chars = 0 THEN 0 ELSE floor((cum_chars - 1) / 4000) END AS INTEGER) AS context_no
FROM c
"""


def map_context(spark: SparkSession, folder: str, query_id: int = QUERY_ID, day: dt.date = REPORT_DAY) -> DataFrame:
    """One context text per chunk of the day's top 100."""
    return CX.map_contexts(_ranked_chunks(Tables(spark, folder), query_id, day))


MAP_CONTEXT_SQL = f"""
WITH {TOP100_SQL}
SELECT chunk_id, CAST(count(*) AS INTEGER) AS n_items,
       string_agg('Paper [arXiv:' || coalesce(metadata.arxiv_id, 'UNKNOWN_ID') || ']:' || chr(10) || coalesce(text, ''),
                  chr(10) || chr(10) || '---' || chr(10) || chr(10) ORDER BY rank) AS context
FROM chunked GROUP BY chunk_id
"""


def map_prompt(spark: SparkSession, folder: str, query_id: int = QUERY_ID, day: dt.date = REPORT_DAY,
               template: str = MAP_PROMPT_TEMPLATE) -> DataFrame:
    """The map instruction filled with each chunk's context."""
    ctx = CX.map_contexts(_ranked_chunks(Tables(spark, folder), query_id, day))
    return ctx.select("chunk_id", CX.fill_template(template, F.col("context")).alias("prompt"))


MAP_PROMPT_SQL = f"""
WITH {TOP100_SQL}, ctx AS (
  SELECT chunk_id,
         string_agg('Paper [arXiv:' || coalesce(metadata.arxiv_id, 'UNKNOWN_ID') || ']:' || chr(10) || coalesce(text, ''),
                    chr(10) || chr(10) || '---' || chr(10) || chr(10) ORDER BY rank) AS context
  FROM chunked GROUP BY chunk_id
)
SELECT chunk_id, {_filled_sql(MAP_PROMPT_TEMPLATE)[0]} || context || {_filled_sql(MAP_PROMPT_TEMPLATE)[1]} AS prompt FROM ctx
"""


def reduce_context(spark: SparkSession, folder: str) -> DataFrame:
    """Map summaries of each report run joined in chunk order."""
    return CX.reduce_contexts(CX.latest_map_rows(Tables(spark, folder).outputs()))


REDUCE_CONTEXT_SQL = f"""
WITH {LATEST_MAP_SQL}
SELECT report_run_id, min(run_date) AS run_date, CAST(count(*) AS INTEGER) AS n_reports,
       string_agg(coalesce(text, ''), chr(10) || chr(10) || '========' || chr(10) || chr(10) ORDER BY chunk_id) AS context
FROM maps GROUP BY report_run_id
"""


def reduce_prompt(spark: SparkSession, folder: str, template: str = REDUCE_PROMPT_TEMPLATE) -> DataFrame:
    """The reduce instruction filled with each run's joined map summaries."""
    ctx = CX.reduce_contexts(CX.latest_map_rows(Tables(spark, folder).outputs()))
    return ctx.select("report_run_id", CX.fill_template(template, F.col("context")).alias("prompt"))


REDUCE_PROMPT_SQL = f"""
WITH {LATEST_MAP_SQL}, ctx AS (
  SELECT report_run_id,
         string_agg(coalesce(text, ''), chr(10) || chr(10) || '========' || chr(10) || chr(10) ORDER BY chunk_id) AS context
  FROM maps GROUP BY report_run_id
)
SELECT report_run_id, {_filled_sql(REDUCE_PROMPT_TEMPLATE)[0]} || context || {_filled_sql(REDUCE_PROMPT_TEMPLATE)[1]} AS prompt
FROM ctx
"""


def latest_outputs(spark: SparkSession, folder: str) -> DataFrame:
    """The final answer of each model call, retries dropped."""
    calls = CX.latest_calls(Tables(spark, folder).outputs())
    return calls.select("output_id", "report_run_id", "stage", "chunk_id", "retries")


LATEST_OUTPUTS_SQL = """
SELECT output_id, report_run_id, stage, chunk_id,
       (count(*) OVER (PARTITION BY report_run_id, stage, chunk_id) - 1)::BIGINT AS retries
FROM llm_outputs
QUALIFY row_number() OVER (PARTITION BY report_run_id, stage, chunk_id ORDER BY created_at DESC, output_id DESC) = 1
"""


def marker_extract(spark: SparkSession, folder: str) -> DataFrame:
    """The post between the markers of each reduce answer."""
    return OU.extract_posts(Tables(spark, folder).outputs())


MARKER_EXTRACT_SQL = f"""
SELECT output_id, report_run_id, coalesce(regexp_matches(text, '{MARKER_RE}'), false) AS matched,
       {BODY_SQL} AS body
FROM llm_outputs WHERE stage = 'reduce'
"""


def marker_missing(spark: SparkSession, folder: str) -> DataFrame:
    """Reduce answers whose markers are missing or incomplete."""
    return OU.missing_markers(Tables(spark, folder).outputs())


MARKER_MISSING_SQL = f"""
SELECT output_id, report_run_id, run_date,
       coalesce(contains(text, '<<<POST_START>>>'), false) AS has_start,
       coalesce(contains(text, '<<<POST_END>>>'), false) AS has_end
FROM llm_outputs WHERE stage = 'reduce' AND NOT coalesce(regexp_matches(text, '{MARKER_RE}'), false)
"""


def citations(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct sorted citations of every model answer."""
    return OU.citation_lists(Tables(spark, folder).outputs())


CITATIONS_SQL = f"""
SELECT output_id, stage,
       coalesce(list_sort(list_distinct(regexp_extract_all(text, '{CITE_RE}', 1))), []) AS ids
FROM llm_outputs
"""


def citation_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How often each paper is cited across all final posts."""
    return OU.citation_counts(Tables(spark, folder).outputs())


CITATION_COUNTS_SQL = f"""
WITH c AS (
  SELECT report_run_id, run_date, unnest(regexp_extract_all(text, '{CITE_RE}', 1)) AS arxiv_id
  FROM llm_outputs WHERE stage = 'reduce'
)
SELECT arxiv_id, count(DISTINCT report_run_id)::BIGINT AS posts, count(*)::BIGINT AS mentions,
       min(run_date) AS first_run_date
FROM c GROUP BY arxiv_id
"""


def citation_check(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each citation of a final post names an indexed paper, and of the report day."""
    t = Tables(spark, folder)
    return OU.citation_check(t.outputs(), t.index())


CITATION_CHECK_SQL = f"""
WITH c AS (
  SELECT DISTINCT output_id, run_date, unnest(regexp_extract_all(text, '{CITE_RE}', 1)) AS arxiv_id
  FROM llm_outputs WHERE stage = 'reduce'
)
SELECT c.output_id, c.arxiv_id,
       EXISTS (SELECT 1 FROM index_nodes n WHERE n.arxiv_id = c.arxiv_id) AS in_index,
       EXISTS (SELECT 1 FROM index_nodes n WHERE n.arxiv_id = c.arxiv_id
               AND n.published_day = CAST(c.run_date - INTERVAL 1 DAY AS DATE)) AS same_day
FROM c
"""


def post_rule_check(spark: SparkSession, folder: str) -> DataFrame:
    """Each final post checked against the reduce rules."""
    outputs = Tables(spark, folder).outputs()
    return OU.rule_check(outputs, CX.latest_map_rows(outputs))


POST_RULE_CHECK_SQL = f"""
WITH {LATEST_MAP_SQL}, posts AS (
  SELECT output_id, report_run_id,
         coalesce(regexp_matches(text, '(?s)<<<POST_START>>>.*<<<POST_END>>>'), false) AS has_markers,
         regexp_extract_all(text, '{CITE_RE}', 1) AS ids
  FROM llm_outputs WHERE stage = 'reduce'
), post_ids AS (
  SELECT DISTINCT output_id, report_run_id, unnest(ids) AS id FROM posts
), map_ids AS (
  SELECT DISTINCT report_run_id, chunk_id, unnest(regexp_extract_all(text, '{CITE_RE}', 1)) AS id FROM maps
), used AS (
  SELECT output_id, count(DISTINCT chunk_id) AS n FROM post_ids JOIN map_ids USING (report_run_id, id) GROUP BY 1
), rep AS (
  SELECT output_id, count(*) AS n FROM (
    SELECT output_id, id FROM (SELECT output_id, unnest(ids) AS id FROM posts) GROUP BY output_id, id HAVING count(*) > 1
  ) GROUP BY output_id
)
SELECT p.output_id, p.report_run_id, p.has_markers, CAST(coalesce(rep.n, 0) AS INTEGER) AS repeated_ids,
       CAST(coalesce(used.n, 0) AS INTEGER) AS reports_used, p.has_markers AND coalesce(used.n, 0) >= 3 AS ok
FROM posts p LEFT JOIN used USING (output_id) LEFT JOIN rep USING (output_id)
"""


def map_representatives(spark: SparkSession, folder: str, query_id: int = QUERY_ID, day: dt.date = REPORT_DAY) -> DataFrame:
    """Default map step: the three papers nearest each chunk's centroid, as cited lines."""
    return SU.representatives(_ranked_chunks(Tables(spark, folder), query_id, day))


MAP_REPRESENTATIVES_SQL = f"""
WITH {TOP100_SQL}, elems AS (
  SELECT c.chunk_id, e.i, avg(e.x::DOUBLE) AS m
  FROM chunked c, unnest(c.vector) WITH ORDINALITY AS e(x, i) GROUP BY c.chunk_id, e.i
), centroids AS (
  SELECT chunk_id, list(m ORDER BY i) AS centroid FROM elems GROUP BY chunk_id
), scored AS (
  SELECT c.chunk_id, c.node_id, c.arxiv_id, c.metadata,
         round(list_sum(list_transform(list_zip(c.vector, g.centroid),
               lambda z: (z[1]::DOUBLE - z[2]) * (z[1]::DOUBLE - z[2]))), 6) AS d
  FROM chunked c JOIN centroids g USING (chunk_id)
)
SELECT chunk_id, CAST(row_number() OVER (PARTITION BY chunk_id ORDER BY d, node_id) AS INTEGER) AS pos, node_id, arxiv_id,
       regexp_replace(metadata.title, '^{WS_RE}+|{WS_RE}+$', '', 'g') || ' [arXiv:' || arxiv_id || ']' AS line
FROM scored QUALIFY pos <= 3
"""


def map_summaries(spark: SparkSession, folder: str, query_id: int = QUERY_ID, day: dt.date = REPORT_DAY,
                  model_factory=None) -> DataFrame:
    """Map summary per chunk: by a caller's model over the map prompts, else the default extractive text."""
    chunks = _ranked_chunks(Tables(spark, folder), query_id, day)
    if model_factory is None:
        return SU.summaries_from_lines(SU.representatives(chunks))
    prompts = CX.map_contexts(chunks).select(
        "chunk_id", CX.fill_template(MAP_PROMPT_TEMPLATE, F.col("context")).alias("prompt")
    )
    return SU.complete(prompts, model_factory).select("chunk_id", F.col("answer").alias("summary"), "complete_error")


def reduce_post(spark: SparkSession, folder: str) -> DataFrame:
    """Default reduce step: one marked post per run, every cited paper once."""
    return SU.reduce_posts(CX.latest_map_rows(Tables(spark, folder).outputs()))


REDUCE_POST_SQL = f"""
WITH {LATEST_MAP_SQL}, cites AS (
  SELECT m.report_run_id, m.chunk_id, t.id, t.pos
  FROM maps m, unnest(regexp_extract_all(m.text, '{CITE_RE}', 1)) WITH ORDINALITY AS t(id, pos)
), firsts AS (
  SELECT * FROM cites
  QUALIFY row_number() OVER (PARTITION BY report_run_id, id ORDER BY chunk_id NULLS FIRST, pos) = 1
), per_run AS (
  SELECT report_run_id, string_agg('[arXiv:' || id || ']', chr(10) ORDER BY chunk_id NULLS FIRST, pos) AS ids,
         count(*) AS n_ids, count(DISTINCT chunk_id) AS n_reports
  FROM firsts GROUP BY report_run_id
)
SELECT r.report_run_id, '<<<POST_START>>>' || chr(10) || coalesce(ids, '') || chr(10) || '<<<POST_END>>>' AS post,
       CAST(coalesce(n_ids, 0) AS INTEGER) AS n_ids, CAST(coalesce(n_reports, 0) AS INTEGER) AS n_reports
FROM (SELECT DISTINCT report_run_id FROM maps) r LEFT JOIN per_run USING (report_run_id)
"""


def reduce_summary(spark: SparkSession, folder: str, model_factory=None) -> DataFrame:
    """Final post per report run: by a caller's model over the reduce prompt, else the default reduce."""
    maps = CX.latest_map_rows(Tables(spark, folder).outputs())
    if model_factory is None:
        return SU.reduce_posts(maps).select("report_run_id", "post")
    prompts = CX.reduce_contexts(maps).select(
        "report_run_id", CX.fill_template(REDUCE_PROMPT_TEMPLATE, F.col("context")).alias("prompt")
    )
    return SU.complete(prompts, model_factory).select("report_run_id", F.col("answer").alias("post"), "complete_error")


def daily_themes(spark: SparkSession, folder: str) -> DataFrame:
    """Top ten distinctive terms per publication day of the index."""
    return SU.daily_themes(Tables(spark, folder).index())


DAILY_THEMES_SQL = """
WITH tok AS (
  SELECT published_day, unnest(regexp_extract_all(lower(text), '[a-z]+')) AS term FROM index_nodes
), tf AS (SELECT published_day, term, count(*) AS tf FROM tok GROUP BY ALL),
dfq AS (SELECT term, count(*) AS df FROM tf GROUP BY term),
n AS (SELECT count(DISTINCT published_day) AS n FROM index_nodes WHERE published_day IS NOT NULL),
s AS (SELECT tf.published_day, tf.term, tf.tf * ln(n.n / dfq.df) AS score FROM tf JOIN dfq USING (term), n)
SELECT published_day, CAST(row_number() OVER (PARTITION BY published_day ORDER BY score DESC, term) AS INTEGER) AS rank,
       term, score
FROM s QUALIFY rank <= 10
"""


def sentence_split(spark: SparkSession, folder: str) -> DataFrame:
    """Each post body split into lines and sentences."""
    return TR.split_sentences(TR.bodies(Tables(spark, folder).outputs()))


# Stripped lines of every non-null reduce body, numbered from 0, in SQL.
BODY_LINES_SQL = f"""
bodies AS (
  SELECT output_id, {BODY_SQL} AS body FROM llm_outputs WHERE stage = 'reduce'
), lines AS (
  SELECT output_id, CAST(i - 1 AS INTEGER) AS line_no, regexp_replace(line, '^{WS_RE}+|{WS_RE}+$', '', 'g') AS line
  FROM bodies, unnest(string_split(body, chr(10))) WITH ORDINALITY AS t(line, i)
  WHERE body IS NOT NULL
)"""

SENTENCE_SPLIT_SQL = f"""
WITH {BODY_LINES_SQL}
SELECT output_id, line_no, CAST(j - 1 AS INTEGER) AS sent_no, sentence
FROM lines, unnest(string_split(regexp_replace(line, '([.!?]){WS_RE}+', '\\1' || chr(1), 'g'), chr(1)))
     WITH ORDINALITY AS s(sentence, j)
"""


def reassemble_text(spark: SparkSession, folder: str) -> DataFrame:
    """Each post body rebuilt from its sentences, layout kept."""
    return TR.reassemble(TR.split_sentences(TR.bodies(Tables(spark, folder).outputs())))


REASSEMBLE_TEXT_SQL = f"""
WITH {BODY_LINES_SQL}
SELECT output_id, string_agg(regexp_replace(line, '([.!?]){WS_RE}+', '\\1 ', 'g'), chr(10) ORDER BY line_no) AS text
FROM lines GROUP BY output_id
"""


def translate_text(spark: SparkSession, folder: str) -> DataFrame:
    """Default word-by-word glossary translation of each post body."""
    t = Tables(spark, folder)
    return TR.translate_glossary(TR.bodies(t.outputs()), t.glossary())


TRANSLATE_TEXT_SQL = f"""
WITH {BODY_LINES_SQL}, terms AS (
  SELECT DISTINCT term, translation FROM glossary_terms WHERE lang = 'tr'
), toks AS (
  SELECT output_id, line_no, j, tok FROM lines, unnest(string_split(line, ' ')) WITH ORDINALITY AS s(tok, j)
), per_line AS (
  SELECT output_id, line_no, string_agg(coalesce(terms.translation, toks.tok), ' ' ORDER BY j) AS line
  FROM toks LEFT JOIN terms ON terms.term = toks.tok GROUP BY output_id, line_no
)
SELECT output_id, 'tr' AS lang, string_agg(line, chr(10) ORDER BY line_no) AS text FROM per_line GROUP BY output_id
"""


def translation_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Which posts may be published in translation."""
    return TR.translation_status(Tables(spark, folder).outputs())


TRANSLATION_GATE_SQL = f"""
SELECT output_id, CASE WHEN text IS NULL OR {BODY_SQL} = '' THEN 'failed' ELSE 'ok' END AS status,
       NOT (text IS NULL OR {BODY_SQL} = '') AS publish
FROM llm_outputs WHERE stage = 'reduce'
"""


def glossary_model_factory(spark: SparkSession, folder: str, lang: str = "tr"):
    """A factory for the glossary translation model; each task loads the glossary file itself."""
    path = Tables(spark, folder).path("glossary_terms")
    return lambda: TR.GlossaryModel.from_parquet(path, lang)


def translate_model(spark: SparkSession, folder: str, model_factory=None) -> DataFrame:
    """Model translation of post sentences, batched, layout restored."""
    t = Tables(spark, folder)
    factory = model_factory or glossary_model_factory(spark, folder)
    return TR.translate_with_model(TR.bodies(t.outputs()), factory)


def post_render(spark: SparkSession, folder: str) -> DataFrame:
    """Dated English and translated post texts with disclaimer and footer."""
    t = Tables(spark, folder)
    return RD.render_posts(t.outputs(), t.glossary())


def _per_lang_sql(values: dict[str, str]) -> str:
    """A CASE over the lang column choosing each language's text."""
    whens = " ".join(f"WHEN '{lang}' THEN {sql_text(v)}" for lang, v in values.items())
    return f"CASE lang {whens} END"


POST_RENDER_SQL = f"""
WITH posts AS (
  SELECT run_date, output_id, body FROM (
    SELECT run_date, output_id, {BODY_SQL} AS body FROM llm_outputs WHERE stage = 'reduce'
    QUALIFY row_number() OVER (PARTITION BY run_date ORDER BY created_at DESC, output_id DESC) = 1
  ) WHERE body IS NOT NULL AND body <> ''
), lines AS (
  SELECT output_id, i AS line_no, regexp_replace(line, '^{WS_RE}+|{WS_RE}+$', '', 'g') AS line
  FROM posts, unnest(string_split(body, chr(10))) WITH ORDINALITY AS t(line, i)
), terms AS (
  SELECT DISTINCT term, translation FROM glossary_terms WHERE lang = 'tr'
), toks AS (
  SELECT output_id, line_no, j, tok FROM lines, unnest(string_split(line, ' ')) WITH ORDINALITY AS s(tok, j)
), per_line AS (
  SELECT output_id, line_no, string_agg(coalesce(terms.translation, toks.tok), ' ' ORDER BY j) AS line
  FROM toks LEFT JOIN terms ON terms.term = toks.tok GROUP BY output_id, line_no
), translated AS (
  SELECT output_id, string_agg(line, chr(10) ORDER BY line_no) AS text FROM per_line GROUP BY output_id
), files AS (
  SELECT run_date, 'en' AS lang, body AS content FROM posts
  UNION ALL
  SELECT p.run_date, 'tr', t.text FROM posts p JOIN translated t USING (output_id)
)
SELECT run_date, lang, {_per_lang_sql(FILE_PREFIXES)} || '_post_' || strftime(run_date, '%Y-%m-%d') || '.md' AS file_name,
       {_per_lang_sql(DISCLAIMERS)} || content || chr(10) || chr(10) || '---' || chr(10) || chr(10)
         || '*' || {_per_lang_sql(FOOTER_LABELS)} || ': ' || strftime(run_date, '%Y-%m-%d') || '*' AS file_text
FROM files
"""


def post_sink(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    """Write the rendered posts as files (one per date and language) and read them back."""
    t = Tables(spark, folder)
    root = out_root or new_run_dir(spark, "posts")
    written = PS.write_posts(RD.render_posts(t.outputs(), t.glossary()), root)
    written.count()
    return PS.read_posts(spark, root)


POST_SINK_SQL = f"""
SELECT run_date, lang, file_name, file_text AS content FROM ({POST_RENDER_SQL})
"""


def weekly_report(spark: SparkSession, folder: str) -> DataFrame:
    """Daily posts of each week combined in day order."""
    return RD.weekly_documents(Tables(spark, folder).outputs())


WEEKLY_REPORT_SQL = f"""
WITH d AS (
  SELECT run_date, {BODY_SQL} AS body FROM llm_outputs WHERE stage = 'reduce'
  QUALIFY row_number() OVER (PARTITION BY run_date ORDER BY created_at DESC, output_id DESC) = 1
)
SELECT CAST(date_trunc('week', run_date) AS DATE) AS week_start, CAST(count(*) AS INTEGER) AS n_days,
       string_agg('## ' || strftime(run_date, '%Y-%m-%d') || chr(10) || chr(10) || body,
                  chr(10) || chr(10) ORDER BY run_date) AS document
FROM d WHERE body IS NOT NULL AND body <> '' GROUP BY 1
"""


def landed_map_summaries(ranked: DataFrame, nodes: DataFrame, answers: DataFrame) -> DataFrame:
    """Every chunk of every report run with the landed answer to its context.

    ``answered`` is false for a chunk without an answer or with a node that
    ``nodes`` lacks. The newest non-null answer to a context counts, and chunks
    with equal contexts share it.
    """
    stored = nodes.select("node_id", "metadata", "text", F.lit(True).alias("_stored"))
    items = CX.assign_chunks(ranked).join(stored, "node_id", "left").withColumn("_item", CX.map_item())
    chunks = items.groupBy("report_run_id", "chunk_id").agg(
        F.count(F.lit(1)).cast("int").alias("n_nodes"),
        F.bool_and(F.col("_stored").isNotNull()).alias("_whole"),
        CX.ordered_join("rank", "_item", MAP_ITEM_SEPARATOR).alias("context"),
    )
    newest = answers.filter(F.col("answer").isNotNull()).groupBy("context").agg(
        F.max(F.struct("answered_at", "answer_id", "answer")).alias("_newest")
    )
    return chunks.join(newest, "context", "left").select(
        "report_run_id", "chunk_id", "n_nodes", F.col("_newest.answer").alias("summary"),
        (F.col("_whole") & F.col("_newest").isNotNull()).alias("answered"),
    )


def map_summaries_model(spark: SparkSession, folder: str) -> DataFrame:
    """A model's landed map summaries of every stored report run that was answered in full.

    All chunks, unanswered ones included, are written to the run folder first,
    where failed runs can be looked up.
    """
    t = Tables(spark, folder)
    chunks = write_once(landed_map_summaries(t.report_nodes(), t.index(), t.model_answers()), "map-answers")
    complete = F.bool_and("answered").over(Window.partitionBy("report_run_id"))
    return chunks.withColumn("_complete", complete).filter("_complete").select("report_run_id", "chunk_id", "n_nodes", "summary")


MAP_SUMMARIES_MODEL_SQL = """
WITH c AS (
  SELECT r.report_run_id, CAST((r.rank - 1) // 20 AS INTEGER) AS chunk_id, CAST(count(*) AS INTEGER) AS n_nodes,
         bool_and(n.node_id IS NOT NULL) AS whole,
         string_agg('Paper [arXiv:' || coalesce(n.metadata.arxiv_id, 'UNKNOWN_ID') || ']:' || chr(10) || n.text,
                    chr(10) || chr(10) || '---' || chr(10) || chr(10) ORDER BY r.rank) AS context
  FROM report_nodes r LEFT JOIN index_nodes n ON n.node_id = r.node_id GROUP BY ALL
), a AS (
  SELECT context, answer FROM model_answers WHERE answer IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY context ORDER BY answered_at DESC, answer_id DESC) = 1
), j AS (
  SELECT c.*, a.answer AS summary FROM c LEFT JOIN a USING (context)
)
SELECT report_run_id, chunk_id, n_nodes, summary FROM j
QUALIFY bool_and(whole AND summary IS NOT NULL) OVER (PARTITION BY report_run_id)
"""


def paper_trace(spark: SparkSession, folder: str) -> DataFrame:
    """Every paper from feed to post: where it is known and the last stage it reached."""
    t = Tables(spark, folder)
    return MO.paper_trace(t.feed(), t.index(), t.ledger(), t.outputs())


PAPER_TRACE_SQL = f"""
WITH f AS (
  SELECT split_part(entry_id_full, '/abs/', -1) AS arxiv_id, min(fetched_at) AS first_fetched, count(DISTINCT fetch_run_id) AS fetches
  FROM feed_entries WHERE contains(entry_id_full, '/abs/') GROUP BY 1
), i AS (
  SELECT arxiv_id, count(*) AS nodes FROM index_nodes GROUP BY 1
), c AS (
  SELECT unnest(regexp_extract_all(text, '{CITE_RE}', 1)) AS arxiv_id, stage, report_run_id FROM llm_outputs
), o AS (
  SELECT arxiv_id, count(DISTINCT report_run_id) FILTER (WHERE stage = 'map') AS map_runs,
         count(DISTINCT report_run_id) FILTER (WHERE stage = 'reduce') AS post_runs FROM c GROUP BY 1
), ids AS (
  SELECT arxiv_id FROM f UNION SELECT arxiv_id FROM i UNION SELECT entry_id FROM processed_ledger UNION SELECT arxiv_id FROM o
), t AS (
  SELECT arxiv_id, first_fetched, coalesce(fetches, 0)::BIGINT AS fetches, coalesce(nodes, 0)::BIGINT AS nodes,
         arxiv_id IN (SELECT entry_id FROM processed_ledger) AS in_ledger,
         coalesce(map_runs, 0)::BIGINT AS map_runs, coalesce(post_runs, 0)::BIGINT AS post_runs
  FROM ids LEFT JOIN f USING (arxiv_id) LEFT JOIN i USING (arxiv_id) LEFT JOIN o USING (arxiv_id)
)
SELECT *, CASE WHEN post_runs > 0 THEN 'posted' WHEN map_runs > 0 THEN 'summarised' WHEN in_ledger THEN 'recorded'
               WHEN nodes > 0 THEN 'indexed' ELSE 'fetched' END AS last_stage
FROM t
"""
