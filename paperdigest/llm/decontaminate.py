"""Finds passages of benchmark items in a corpus.

Every run of ten words of an item must be found wherever it stands in a
document. A run can only stand where its rarest shingle (three words) stands,
so only that one is looked up; the position then tells where the run would
begin, and the words there are compared with the run.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paperdigest.llm.tables import let, stage

WINDOW = 10
SHINGLE = 3
_BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and all other characters unchanged."""
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def folded(text: Column) -> Column:
    """A faster lower-casing for finding candidates: texts equal under ``ascii_lower`` are equal under it too.

    The capital sigma is replaced first because its lower case depends on what follows.
    """
    return F.lower(F.replace(text, F.lit("Σ"), F.lit("σ")))


def words_of(lowered: Column) -> Column:
    """Words of a lower-cased text: runs of digits, a-z and characters beyond ASCII; null has none."""
    return F.array_remove(F.split(F.coalesce(lowered, F.lit("")), _BREAKS), "")


def run_of(words: Column, start: Column, size: Column) -> Column:
    return F.array_join(F.slice(words, start, size), " ")


def item_windows(items: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Every run of WINDOW words of every item; a shorter item is one run."""
    words = items.select(F.col(id_col).cast("string").alias("item"), words_of(ascii_lower(F.col(text_col))).alias("words"))
    words = words.filter(F.size("words") > 0).withColumn("size", F.least(F.size("words"), F.lit(WINDOW)))
    starts = words.withColumn("start", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("size") + 1)))
    return starts.select("item", "size", run_of(F.col("words"), F.col("start"), F.col("size")).alias("window"))


def shingles(words: Column, widths: list[int]) -> Column:
    """Position (from 1), width and hash of every shingle of an array of words."""

    def of_width(k: int, w: Column) -> Column:
        starts = F.slice(F.sequence(F.lit(1), F.size(w) + 1), 1, F.greatest(F.size(w) - k + 1, F.lit(0)))
        return F.transform(starts, lambda i: F.struct(
            i.alias("at"), F.lit(k).alias("width"), F.xxhash64(*(F.get(w, i + (j - 1)) for j in range(k))).alias("shingle")
        ))

    return let(words, lambda w: F.concat(*(of_width(k, w) for k in widths)))


def find_benchmark_passages(
    docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text"
) -> DataFrame:
    """For every row of ``docs``: its words, how many lie inside item passages, and the items found.

    ``items`` lists the ids (as strings, sorted) of the items with a passage in
    the text; an item without an id counts for the hit words only. Null and
    empty texts have no words, and an empty item table hits nothing. Repeated
    rows are judged each.
    """
    windows = stage(item_windows(items, item_id_col, item_text_col), "item-windows")
    widths = sorted(r[0] for r in windows.select(F.least("size", F.lit(SHINGLE))).distinct().collect()) or [SHINGLE]
    own = windows.select("size", "window").distinct().select("size", "window", F.inline(shingles(F.split(folded(F.col("window")), " "), widths)))
    own = stage(own.filter(F.col("width") == F.least("size", F.lit(SHINGLE))).withColumnRenamed("at", "offset"), "window-shingles")

    # Count each benchmark shingle in the corpus, then look up only the rarest one of each run.
    found = docs.select(F.col(id_col).alias("_doc"), F.inline(shingles(words_of(folded(F.col(text_col))), widths)))
    counted = found.join(stage(own.select("shingle").distinct(), "benchmark-shingles"), "shingle").groupBy("shingle").count()
    ranked = own.join(stage(counted, "shingle-counts"), "shingle", "left")
    rarest = ranked.groupBy("size", "window").agg(F.min(F.struct(F.coalesce("count", F.lit(0)).alias("n"), "shingle", "offset")).alias("rare"))
    rarest = stage(rarest.filter("rare.n > 0").select("size", "window", "rare.shingle", "rare.offset"), "rarest-shingles")
    hits = stage(found.join(stage(rarest.select("shingle").distinct(), "prefix-shingles"), "shingle").select("_doc", "at", "shingle"), "prefix-hits")

    begin = F.col("at") - F.col("offset") + 1
    possible = hits.join(rarest, "shingle").select("_doc", begin.alias("start"), "size", "window").filter("start > 0")
    by_doc = stage(possible.groupBy("_doc").agg(F.collect_set(F.struct("start", "size", "window")).alias("_possible")), "possible-runs").hint("merge")

    text = F.col(text_col)
    texts = docs.select(id_col, text_col).join(by_doc, F.col(id_col).eqNullSafe(F.col("_doc")), "left")
    texts = texts.select(id_col, "_possible", words_of(F.when(F.col("_possible").isNull(), folded(text)).otherwise(ascii_lower(text))).alias("_words"))
    real = F.filter("_possible", lambda p: run_of(F.col("_words"), p["start"], p["size"]) == p["window"])
    texts = texts.select(id_col, F.size("_words").cast("long").alias("n_words"), real.alias("_hits"))
    covered = F.flatten(F.transform("_hits", lambda h: F.sequence(h["start"], h["start"] + h["size"] - 1)))
    checked = stage(texts.select(
        F.monotonically_increasing_id().alias("_row"), id_col, "n_words",
        F.coalesce(F.size(F.array_distinct(covered)), F.lit(0)).cast("long").alias("n_hit"),
        F.array_distinct(F.transform("_hits", lambda h: h["window"])).alias("_windows"),
    ), "checked-documents")

    in_doc = checked.select("_row", F.explode("_windows").alias("window")).join(windows.select("window", "item"), "window")
    items_of = in_doc.groupBy("_row").agg(F.array_sort(F.collect_set("item")).alias("items"))
    none = F.array().cast("array<string>")
    return checked.join(items_of, "_row", "left").select(id_col, "n_words", "n_hit", F.coalesce("items", none).alias("items"))
