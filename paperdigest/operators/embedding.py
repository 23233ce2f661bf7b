"""Text embedding: a deterministic default and a slot for a real model.

The default is the hashing trick written as Spark expressions (no Python
worker). A caller-supplied model runs through ``mapInPandas``: it is loaded
once per task and sees Arrow batches, and every row gets either a vector or an
error text, so failing rows can be kept out of the index and retried.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import vectors as V
from ..params import EMBED_DIM


def embed_hash(df: DataFrame, text_col: str = "text", out_col: str = "vector", dim: int = EMBED_DIM) -> DataFrame:
    """Add ``out_col``: L2-normalised hashed token counts (doubles), null without tokens."""
    counted = df.withColumn("_counts", V.hashed_counts(F.col(text_col), dim))
    return counted.withColumn(out_col, V.l2_normalise("_counts", dim)).drop("_counts")


EmbedModel = Callable[[list[str]], list[list[float]]]


def embed_with_model(
    df: DataFrame,
    model_factory: Callable[[], EmbedModel],
    text_col: str = "text",
    out_col: str = "vector",
) -> DataFrame:
    """Add ``out_col`` (array<float>) and ``embed_error`` using a caller's model.

    ``model_factory`` is called once per task and returns a function from a
    list of texts to a list of vectors. A batch that raises is retried row by
    row, so one bad text only fails its own row.
    """
    out_schema = T.StructType(
        list(df.schema.fields)
        + [
            T.StructField(out_col, T.ArrayType(T.FloatType())),
            T.StructField("embed_error", T.StringType()),
        ]
    )

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = model_factory()
        for pdf in batches:
            texts = pdf[text_col].fillna("").tolist()
            vectors: list = [None] * len(texts)
            errors: list = [None] * len(texts)
            try:
                vectors = list(model(texts))
            except Exception:
                for i, t in enumerate(texts):
                    try:
                        vectors[i] = list(model([t]))[0]
                    except Exception as err:
                        errors[i] = f"{type(err).__name__}: {err}"
            pdf = pdf.copy()
            pdf[out_col] = vectors
            pdf["embed_error"] = errors
            yield pdf

    return df.mapInPandas(run, out_schema)


def embed_text(df: DataFrame, text_col: str, out_col: str, model_factory: Callable[[], EmbedModel] | None = None) -> DataFrame:
    """Add ``out_col`` with the given model, or the hashed default without one; rows that fail have a null vector."""
    if model_factory is None:
        return embed_hash(df, text_col, out_col)
    return embed_with_model(df, model_factory, text_col, out_col).drop("embed_error")
