"""Column expressions for ids, white space, markers and citations.

All are built-in Spark expressions (JVM side, inside whole-stage codegen where
Spark supports it); none calls Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..params import CITATION_PATTERN, POST_END, POST_START, WANTED_CATEGORIES, WHITE_SPACE_CLASS

WS = WHITE_SPACE_CLASS
_STRIP_PATTERN = f"^{WS}+|{WS}+$"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def short_id(entry_id_full: str | Column = "entry_id_full") -> Column:
    """Text after the last '/abs/' of the entry URL; null without '/abs/'."""
    c = col_(entry_id_full)
    return F.when(c.contains("/abs/"), F.substring_index(c, "/abs/", -1))


def base_id(arxiv_id: str | Column = "arxiv_id") -> Column:
    """Short id without a trailing 'v' + digits."""
    return F.regexp_replace(col_(arxiv_id), r"v[0-9]+\z", "")


def version(arxiv_id: str | Column = "arxiv_id") -> Column:
    """The digits of a trailing 'v' + digits as an integer, null if absent."""
    digits = F.regexp_extract(col_(arxiv_id), r"v([0-9]+)\z", 1)
    return F.when(digits != "", digits.try_cast("int"))


def strip(text: str | Column) -> Column:
    """Remove leading and trailing Unicode white space (like Python's str.strip)."""
    return F.regexp_replace(col_(text), _STRIP_PATTERN, "")


def newline_to_space(text: str | Column) -> Column:
    """Replace every newline by one space; runs are kept, nothing trimmed."""
    return F.replace(col_(text), F.lit("\n"), F.lit(" "))


def words(text: str | Column) -> Column:
    """Maximal runs of non-white-space characters."""
    return F.filter(F.split(col_(text), f"{WS}+"), lambda w: w != "")


def ascii_tokens(text: str | Column) -> Column:
    """Maximal runs of ASCII a-z in the lower-cased text."""
    return F.regexp_extract_all(F.lower(col_(text)), F.lit("[a-z]+"), 0)


def has_token(text: str | Column) -> Column:
    """True when :func:`ascii_tokens` finds at least one; false for null."""
    return F.coalesce(F.lower(col_(text)).rlike("[a-z]"), F.lit(False))


def has_ascii_letter(text: str | Column) -> Column:
    """True when the text holds an ASCII letter in any case; false for null."""
    return F.coalesce(col_(text).rlike("[A-Za-z]"), F.lit(False))


def wanted_categories() -> Column:
    return F.array(*[F.lit(c) for c in WANTED_CATEGORIES])


def is_wanted(categories: str | Column = "categories") -> Column:
    """At least one wanted code in the list (exact match); null lists never match."""
    return F.coalesce(F.arrays_overlap(col_(categories), wanted_categories()), F.lit(False))


def n_wanted(categories: str | Column = "categories") -> Column:
    """Number of distinct wanted codes in the list."""
    return F.size(F.array_intersect(F.coalesce(col_(categories), F.array().cast("array<string>")), wanted_categories()))


def author_names(authors: str | Column = "authors") -> Column:
    """List of author name strings in input order; a null list stays null."""
    return F.transform(col_(authors), lambda a: a["name"])


def _quote(s: str) -> str:
    return r"\Q" + s + r"\E"


MARKED_PATTERN = "(?s)" + _quote(POST_START) + "(.*?)" + _quote(POST_END)


def has_markers(text: str | Column = "text") -> Column:
    """True when the start marker is followed later by the end marker; false for null."""
    return F.coalesce(col_(text).rlike(MARKED_PATTERN), F.lit(False))


def post_body(text: str | Column = "text") -> Column:
    """Text between the first start marker and the next end marker, stripped.

    With no such pair the whole text stripped; null stays null. An empty pair
    gives ''.
    """
    c = col_(text)
    inner = F.regexp_extract(c, MARKED_PATTERN, 1)
    return strip(F.when(c.rlike(MARKED_PATTERN), inner).otherwise(c))


def citations(text: str | Column = "text") -> Column:
    """Every captured citation id, in text order, repeats kept; null text gives []."""
    return F.coalesce(
        F.regexp_extract_all(col_(text), F.lit(CITATION_PATTERN), 1),
        F.array().cast("array<string>"),
    )


def sorted_distinct(arr: Column) -> Column:
    return F.array_sort(F.array_distinct(arr))


def time_text(column: str) -> Column:
    """A time without zone as 'yyyy-MM-dd HH:mm:ss', whatever the session's time zone."""
    return F.substring(F.col(column).cast("timestamp_ntz").cast("string"), 1, 19)


def utc_micros(column: str | Column) -> Column:
    """Microseconds since 1970 of a time without zone, read as UTC whatever the session's time zone."""
    return F.unix_micros(F.concat(col_(column).cast("timestamp_ntz").cast("string"), F.lit("Z")).cast("timestamp"))


def from_utc_micros(column: str | Column) -> Column:
    """The time without zone that :func:`utc_micros` gives back."""
    seconds = (col_(column).cast("decimal(20,0)") / 1_000_000).cast("decimal(18,6)")
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)
