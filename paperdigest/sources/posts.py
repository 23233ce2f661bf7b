"""Post sink: one UTF-8 file per run date and language, replaced on a rerun.

Spark's file writers choose their own part-file names, so the named files are
written by the executors themselves, one row per file, through the Arrow file
system layer (local paths, HDFS, S3 and GCS URIs). Writing a file of the same
name replaces it; files of other dates are never touched.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def filesystem_of(uri: str):
    """The Arrow file system of a path or URI, and the path in it."""
    from pyarrow import fs

    if uri.startswith("file:"):
        local = uri[len("file:"):]
        while local.startswith("//"):
            local = local[1:]
        return fs.LocalFileSystem(), local
    return fs.FileSystem.from_uri(uri)


def post_folder(root: str, run_date: str, lang: str) -> str:
    return f"{root.rstrip('/')}/run_date={run_date}/lang={lang}"


def write_posts(rendered: DataFrame, root: str) -> DataFrame:
    """Write each (run_date, lang, file_name, file_text) row as a file; returns what was written."""
    schema = T.StructType(
        [
            T.StructField("run_date", T.StringType()),
            T.StructField("lang", T.StringType()),
            T.StructField("file_name", T.StringType()),
            T.StructField("bytes", T.LongType()),
        ]
    )

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesystem, base = filesystem_of(root)
        out = []
        for pdf in batches:
            for run_date, lang, name, text in zip(pdf["run_date"], pdf["lang"], pdf["file_name"], pdf["file_text"]):
                folder = post_folder(base, run_date, lang)
                filesystem.create_dir(folder, recursive=True)
                data = (text or "").encode("utf-8")
                with filesystem.open_output_stream(f"{folder}/{name}") as stream:
                    stream.write(data)
                out.append((run_date, lang, name, len(data)))
        yield pd.DataFrame(out, columns=["run_date", "lang", "file_name", "bytes"])

    rows = rendered.select(
        F.date_format("run_date", "yyyy-MM-dd").alias("run_date"), "lang", "file_name", "file_text"
    )
    return rows.mapInPandas(write, schema)


def read_posts(spark: SparkSession, root: str) -> DataFrame:
    """Every written post file read back whole: run_date, lang, file_name, content; no rows when none was written."""
    from pyarrow.fs import FileType

    filesystem, base = filesystem_of(root)
    if filesystem.get_file_info(base).type == FileType.NotFound:
        return spark.createDataFrame([], "run_date date, lang string, file_name string, content string")
    raw = spark.read.option("basePath", root).text(f"{root.rstrip('/')}/run_date=*/lang=*/*.md", wholetext=True)
    return raw.select(
        F.col("run_date").cast("date").alias("run_date"),
        F.col("lang").cast("string").alias("lang"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("value").alias("content"),
    )
