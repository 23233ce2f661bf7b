"""Sentence-level translation that keeps the layout of a text.

A body is split into lines (empty lines kept) and each stripped line into
sentences after '.', '!' or '?' plus white space. The default translator is
a glossary lookup per space-separated token, as a join of each text's distinct
tokens with the glossary, whatever the size of either.
A translation model plugs in through :func:`translate_with_model`: distinct
sentences go to the model once, and the results are joined back and
reassembled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import text as X
from ..params import TARGET_LANG
from ..session import write_once
from .contexts import ordered_join

SENTENCE_BREAK = f"(?<=[.!?]){X.WS}+"


def bodies(outputs: DataFrame) -> DataFrame:
    """Reduce answers with a non-null post body."""
    rows = outputs.filter(F.col("stage") == "reduce").select("output_id", X.post_body("text").alias("body"))
    return rows.filter(F.col("body").isNotNull())


def split_sentences(texts: DataFrame, key: str = "output_id", text_col: str = "body") -> DataFrame:
    """One row per (key, line_no, sent_no, sentence); empty lines give one '' sentence."""
    lines = texts.select(key, F.posexplode(F.split(F.col(text_col), "\n", -1)).alias("line_no", "_line"))
    lines = lines.withColumn("_line", X.strip("_line"))
    sents = lines.select(
        key, "line_no", F.posexplode(F.split(F.col("_line"), SENTENCE_BREAK, -1)).alias("sent_no", "sentence")
    )
    return sents.select(key, F.col("line_no").cast("int"), F.col("sent_no").cast("int"), "sentence")


def reassemble(sentences: DataFrame, key: str = "output_id", sentence_col: str = "sentence") -> DataFrame:
    """Sentences joined by one space per line, lines joined by newline, in order."""
    lines = sentences.groupBy(key, "line_no").agg(ordered_join("sent_no", sentence_col, " ").alias("_line"))
    return lines.groupBy(key).agg(ordered_join("line_no", "_line", "\n").alias("text"))


def glossary_terms(glossary: DataFrame, lang: str = TARGET_LANG) -> DataFrame:
    """(term, translation) of one language, one row per term."""
    return glossary.filter(F.col("lang") == lang).dropDuplicates(["lang", "term"]).select("term", "translation")


def line_tokens(line: F.Column, strip: bool = True) -> F.Column:
    """A line's tokens between single spaces, its ends stripped first unless ``strip`` is off."""
    return F.split(X.strip(line) if strip else line, " ", -1)


def translate_tokens_expr(text: F.Column, mapping: F.Column, strip: bool = True) -> F.Column:
    """Per line: look each token up and rejoin them."""
    def line_fn(line):
        toks = line_tokens(line, strip)
        return F.array_join(F.transform(toks, lambda t: F.coalesce(F.try_element_at(mapping, t), t)), " ")

    return F.array_join(F.transform(F.split(text, "\n", -1), line_fn), "\n")


def translate_glossary(texts: DataFrame, glossary: DataFrame, lang: str = TARGET_LANG,
                       key: str = "output_id", text_col: str = "body", strip: bool = True) -> DataFrame:
    """(key, lang, text): each text translated token by token, layout kept (and line ends, unless ``strip`` is on).

    Each text's distinct tokens are joined with the glossary, and what was
    found becomes the text's own small map.
    """
    tokens = F.flatten(F.transform(F.split(text_col, "\n", -1), lambda line: line_tokens(line, strip)))
    used = texts.select(F.col(key).alias("_key"), F.explode(F.array_distinct(tokens)).alias("term")).distinct()
    known = used.join(glossary_terms(glossary, lang), "term").groupBy("_key").agg(
        F.map_from_entries(F.collect_list(F.struct("term", "translation"))).alias("_known")
    )
    joined = texts.join(known, F.col(key).eqNullSafe(F.col("_key")), "left")
    return joined.select(key, F.lit(lang).alias("lang"), translate_tokens_expr(F.col(text_col), F.col("_known"), strip).alias("text"))


def glossary_entries(phrases: DataFrame, glossary: DataFrame, lang: str = TARGET_LANG) -> DataFrame:
    """(entry, translation) of all phrases and words of one language; a phrase goes before an equal word.

    A phrase is one or more words with single spaces between them; others can
    never be met in a text and are left out.
    """
    known = phrases.filter((F.col("lang") == lang) & ~F.col("phrase").rlike(r"^ | \z|  |\n") & (F.col("phrase") != ""))
    words = glossary.filter((F.col("lang") == lang) & ~F.col("term").rlike(r"[ \n]") & (F.col("term") != ""))
    both = known.select(F.col("phrase").alias("entry"), F.lit(1).alias("_rank"), "translation").unionByName(
        words.select(F.col("term").alias("entry"), F.lit(0).alias("_rank"), "translation")
    )
    return both.groupBy("entry").agg(F.max(F.struct("_rank", "translation")).alias("_best")).select("entry", "_best.translation")


def replace_phrases(text: str, known: dict[str, str]) -> str:
    """Go through the words of ``text`` and put in the translation of the longest known phrase that begins at each."""
    longest, lines = max((entry.count(" ") for entry in known), default=0) + 1, []
    for line in text.split("\n"):
        words, out, at = line.split(" "), [], 0
        while at < len(words):
            sizes = range(min(longest, len(words) - at), 0, -1)
            size = next((n for n in sizes if " ".join(words[at : at + n]) in known), 0)
            out.append(known[" ".join(words[at : at + size])] if size else words[at])
            at += size or 1
        lines.append(" ".join(out))
    return "\n".join(lines)


def translate_phrases(texts: DataFrame, phrases: DataFrame, glossary: DataFrame, lang: str = TARGET_LANG,
                      key: str = "output_id", text_col: str = "text") -> DataFrame:
    """(key, text): whole texts translated by phrases and words, the longest phrase first, white space kept.

    The distinct runs of words of each text, up to the length of the longest
    phrase, are joined with the glossary. What is found becomes the text's own
    small glossary, so no task ever holds the whole one, whatever its size.
    """
    entries = glossary_entries(phrases, glossary, lang)
    spaces = F.length("entry") - F.length(F.replace("entry", F.lit(" "), F.lit("")))
    longest = (entries.agg(F.max(spaces)).first()[0] or 0) + 1

    def runs(line: F.Column) -> F.Column:
        words = F.split(line, " ", -1)
        sizes = F.sequence(F.lit(1), F.lit(longest))
        return F.flatten(F.transform(F.sequence(F.lit(1), F.size(words)), lambda at: F.transform(sizes, lambda n: F.array_join(F.slice(words, at, n), " "))))

    found = F.flatten(F.transform(F.split(text_col, "\n", -1), runs))
    used = texts.select(F.col(key).alias("_key"), F.explode(F.array_distinct(found)).alias("entry"))
    known = used.join(entries, "entry").groupBy("_key").agg(F.collect_set(F.struct("entry", "translation")).alias("_known"))
    joined = texts.select(key, text_col).join(known, F.col(key).eqNullSafe(F.col("_key")), "left").select(key, F.col(text_col).alias("text"), "_known.entry", "_known.translation")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            known = ({} if e is None else dict(zip(e, t)) for e, t in zip(pdf["entry"], pdf["translation"]))
            pdf["text"] = [None if text is None else replace_phrases(text, k) for text, k in zip(pdf["text"], known)]
            yield pdf[[key, "text"]]

    return joined.mapInPandas(run, T.StructType([texts.schema[key], T.StructField("text", T.StringType())]))


def translation_status(outputs: DataFrame) -> DataFrame:
    """'failed' for a missing text or empty body, else 'ok'; only 'ok' posts are published."""
    rows = outputs.filter(F.col("stage") == "reduce").select(
        "output_id", F.col("text").isNull().alias("_null"), X.post_body("text").alias("_body")
    )
    status = F.when(F.col("_null") | (F.col("_body") == ""), "failed").otherwise("ok")
    return rows.select("output_id", status.alias("status")).withColumn("publish", F.col("status") == "ok")


TranslationModel = Callable[[list[str]], list[str]]


def translate_with_model(
    texts: DataFrame,
    model_factory: Callable[[], TranslationModel],
    key: str = "output_id",
    text_col: str = "body",
    lang: str = TARGET_LANG,
) -> DataFrame:
    """(key, lang, text, ok): sentences translated by a caller's model, layout restored.

    Distinct non-empty sentences are translated once each (a repeated
    sentence costs one call), in Arrow batches, with the model loaded once per
    task. A sentence whose batch and single retry both fail keeps its source
    text and marks the whole text not ok.
    """
    sents = split_sentences(texts, key, text_col)
    distinct = sents.select("sentence").filter(F.col("sentence") != "").distinct()
    schema = T.StructType(
        [T.StructField("sentence", T.StringType()), T.StructField("translated", T.StringType()),
         T.StructField("ok", T.BooleanType())]
    )

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = model_factory()
        for pdf in batches:
            src = pdf["sentence"].tolist()
            try:
                out, ok = list(model(src)), [True] * len(src)
            except Exception:
                out, ok = [], []
                for s in src:
                    try:
                        out.append(list(model([s]))[0])
                        ok.append(True)
                    except Exception:
                        out.append(s)
                        ok.append(False)
            yield pd.DataFrame({"sentence": src, "translated": out, "ok": ok})

    translated = write_once(distinct.mapInPandas(run, schema), "translations")
    # Empty sentences (empty lines) stay out of the join: they are frequent and need no model.
    filled = sents.filter(F.col("sentence") != "").join(translated, "sentence", "left").select(
        key, "line_no", "sent_no",
        F.coalesce("translated", "sentence").alias("sentence"),
        F.coalesce("ok", F.lit(True)).alias("ok"),
    )
    empty = sents.filter(F.col("sentence") == "").select(key, "line_no", "sent_no", "sentence", F.lit(True).alias("ok"))
    back = filled.unionByName(empty)
    status = back.groupBy(key).agg(F.bool_and("ok").alias("ok"))
    text = reassemble(back, key)
    return text.join(status, key).select(key, F.lit(lang).alias("lang"), "text", "ok")


class GlossaryModel:
    """A small deterministic translation model: word-for-word glossary lookup.

    Stands in for a neural translator where none is installed; it translates
    a sentence token by token (single spaces), leaving unknown tokens as they are.
    """

    def __init__(self, terms: dict[str, str]):
        self.terms = terms

    @classmethod
    def from_parquet(cls, path: str, lang: str = TARGET_LANG) -> "GlossaryModel":
        """Load the (term, lang, translation) table of one language, as a model loads weights."""
        import pyarrow.parquet as pq

        from ..sources.posts import filesystem_of

        filesystem, local = filesystem_of(path)
        table = pq.read_table(local, filesystem=filesystem, columns=["term", "lang", "translation"])
        terms: dict[str, str] = {}
        for term, tl, tr in zip(*(table.column(c).to_pylist() for c in ("term", "lang", "translation"))):
            if tl == lang and term is not None and term not in terms:
                terms[term] = tr
        return cls(terms)

    def __call__(self, sentences: list[str]) -> list[str]:
        return [" ".join(self.terms.get(t, t) for t in s.split(" ")) for s in sentences]
