"""Removal of repeated passages of several lines.

Texts are cut into chunks of lines where a hash that rolls over their lines
says so. The cuts depend on nothing but the lines around them, so a repeated
passage is cut alike wherever it stands, and its chunks are found again as
wholes, compared byte by byte. What reaches beyond the cuts, at both ends of a
passage or in one too short for a cut, is found line by line: a passage is
repeated exactly where each two neighbouring lines of it are. Neighbouring chunks
share the line at the cut, so that each pair of lines lies in one chunk.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paperdigest.llm.tables import let, stage

#: One line in so many is a cut, on average.
LINES_PER_CUT = 4


def text_lines(text: Column) -> Column:
    """The lines of a text, each with the blank lines after it; joined with newlines they give the text back.

    Only the first can be blank, when the text begins with blank lines.
    """
    return F.split(text, r"\n(?=[^\S\n]*\S)")


def _bare(line: Column) -> Column:
    """A line without the blank lines after it."""
    return F.substring_index(line, "\n", 1)


def line_chunks(lines: Column) -> Column:
    """Chunks of two lines or more as (first, last): positions of their lines, with the line at a cut in both chunks."""
    begin = F.when(F.get(lines, F.lit(0)).rlike(r"\S"), 0).otherwise(1)
    end = F.size(lines) - 1

    def starts(hashes: Column) -> Column:
        def is_start(i: Column) -> Column:
            return (i == begin) | ((i > begin) & (F.pmod(F.xxhash64(F.get(hashes, i - 1), F.get(hashes, i)), F.lit(LINES_PER_CUT)) == 0))

        return F.filter(F.sequence(F.lit(0), end - 1), is_start)

    def spans(first: Column) -> Column:
        last = F.concat(F.slice(first, F.lit(2), F.size(first)), F.array(end))
        return F.zip_with(first, last, lambda a, b: F.struct(a.alias("first"), b.alias("last")))

    return F.when(end > begin, let(let(F.transform(lines, lambda line: F.xxhash64(_bare(line))), starts), spans))


def _chunk_text(lines: Column, chunk: Column) -> Column:
    body = F.slice(lines, chunk["first"] + 1, chunk["last"] - chunk["first"])
    return F.concat(F.array_join(body, "\n"), F.lit("\n"), _bare(F.get(lines, chunk["last"])))


def _pairs(lines: Column, chunk: Column) -> Column:
    """For each line of a chunk but the last, 128 bits of the SHA-256 of it, the next line and what is between."""

    def key(i: Column) -> Column:
        return F.substring(F.unhex(F.sha2(F.concat(F.get(lines, i), F.lit("\n"), _bare(F.get(lines, i + 1))), 256)), 1, 16)

    return F.transform(F.sequence(chunk["first"], chunk["last"] - 1), key)


# Within one text, what overlaps its first place is no second copy.
IS_LATER = "struct(_doc, _row) > struct(_first._doc, _first._row) OR (_doc = _first._doc AND _row = _first._row AND _at > _first._at + 1)"


def remove_repeated_chunks(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without repeated passages of two lines or more; all rows and columns stay.

    A passage stays where it stands first: in the document with the smallest id
    and there at its first place. Blank lines do not count as lines, but must be
    alike inside a passage. Passages are looked for in the texts as given, so
    that the first place of every line stays. A text of repeated passages only
    becomes empty; null stays null. Rows that share an id count as one document,
    equal ones as one row; rows without an id keep what other documents hold too.
    """
    texts = docs.filter(F.col(id_col).isNotNull()).select(F.col(id_col).alias("_doc"), F.xxhash64(text_col).alias("_row"), F.col(text_col).alias("_text"))

    def chunks(content) -> DataFrame:
        found = let(text_lines(F.col("_text")), lambda lines: F.transform(line_chunks(lines), lambda chunk: F.struct(
            chunk["first"].alias("_at"), F.xxhash64(_chunk_text(lines, chunk)).alias("_hash"), content(lines, chunk).alias("_content"))))
        return texts.select("_doc", "_row", F.inline(found))

    place = F.struct("_doc", "_row", "_at")
    # Grouping by the text itself compares bytes. A hash that two texts share stands for neither: their lines are compared below.
    distinct = chunks(_chunk_text).groupBy("_hash", "_content").agg(F.min(place).alias("_first"), F.count("*").alias("_n"))
    by_hash = distinct.groupBy("_hash").agg(F.min("_first").alias("_first"), F.sum("_n").alias("_n"), F.count("*").alias("_texts"))
    copied = stage(by_hash.filter("_n > 1 AND _texts = 1").select("_hash", "_first"), "repeated-chunks")
    is_copy = F.isnotnull("_first") & F.expr(IS_LATER)
    marked = stage(chunks(_pairs).join(copied, "_hash", "left").select("_doc", "_row", "_at", "_content", is_copy.alias("_copy")), "line-chunks")

    # The first place of a pair of lines is never inside a later copy of a chunk, so copies need no look-up.
    pairs = marked.filter("NOT _copy").select("_doc", "_row", F.posexplode("_content").alias("_i", "_pair"), (F.col("_at") + F.col("_i")).alias("_at"))
    held = pairs.groupBy("_pair").agg(F.min(place).alias("_first"), F.count("*").alias("_n"))
    shared = stage(held.filter("_n > 1").select("_pair", "_first"), "shared-line-pairs")
    single = pairs.join(shared, "_pair").filter(IS_LATER).select("_doc", "_row", F.array("_at").alias("_places"))
    whole = marked.filter("_copy").select("_doc", "_row", F.sequence(F.col("_at"), F.col("_at") + F.size("_content") - 1).alias("_places"))
    places = F.array_distinct(F.flatten(F.collect_list("_places")))
    by_row = stage(single.unionByName(whole).groupBy("_doc", "_row").agg(places.alias("_repeated")), "repeated-line-pairs")

    def left(lines: Column) -> Column:
        gone = F.concat("_repeated", F.transform("_repeated", lambda i: i + 1))
        kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), gone)
        return F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n")

    # As one struct, the given columns cannot clash with the ones made here.
    rows = docs.select(F.struct("*").alias("_given"))
    text, doc = F.col("_given")[text_col], F.col("_given")[id_col]
    joined = rows.join(by_row.hint("merge"), (doc == F.col("_doc")) & (F.xxhash64(text) == F.col("_row")), "left")
    clean = F.regexp_replace(let(text_lines(text), left), r"\A\s+\z", "")
    new_text = F.when(F.col("_repeated").isNull(), text).otherwise(clean)
    return joined.select(*((new_text if name == text_col else F.col("_given")[name]).alias(name) for name in docs.columns))
