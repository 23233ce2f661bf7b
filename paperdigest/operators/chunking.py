"""Cut paper texts into overlapping word windows (the index nodes).

Windows are generated per row with ``sequence`` + ``posexplode`` and ``slice``:
no shuffle, and a long text only multiplies its own rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import text as X
from ..params import WINDOW_MIN_TAIL, WINDOW_STEP, WINDOW_WORDS


def window_count(n_words: F.Column, size: int = WINDOW_WORDS, step: int = WINDOW_STEP, tail: int = WINDOW_MIN_TAIL) -> F.Column:
    """Windows start at 0, step, 2*step, ...; a later start s only while s + tail < n."""
    later = F.floor((n_words - tail - 1) / step)
    return F.when(n_words <= 0, F.lit(0)).otherwise(F.lit(1) + F.greatest(later, F.lit(0)).cast("int"))


def word_windows(
    df: DataFrame,
    text_col: str = "text",
    keep: list[str] | None = None,
    size: int = WINDOW_WORDS,
    step: int = WINDOW_STEP,
    tail: int = WINDOW_MIN_TAIL,
) -> DataFrame:
    """One row per window: ``keep`` columns, chunk_no, window text and n_words.

    Words are maximal runs of non-white-space; a text without words gives no row.
    """
    keep = keep if keep is not None else [c for c in df.columns if c != text_col]
    words = df.select(*keep, X.words(text_col).alias("_words")).withColumn("_n", F.size("_words"))
    with_starts = words.filter(F.col("_n") > 0).select(
        *keep,
        "_words",
        F.posexplode(F.sequence(F.lit(0), window_count(F.col("_n"), size, step, tail) - 1)).alias("chunk_no", "_j"),
    )
    sliced = with_starts.select(
        *keep,
        F.col("chunk_no").cast("int").alias("chunk_no"),
        F.slice("_words", F.col("_j") * step + 1, size).alias("_w"),
    )
    return sliced.select(*keep, "chunk_no", F.array_join("_w", " ").alias("text"), F.size("_w").cast("int").alias("n_words"))
