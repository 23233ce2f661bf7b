"""Append-only tables made of a read-only base and a writable part.

The vector index and the processed ledger are both append-only. A store reads
every listed location (missing ones count as empty) and appends only to its
own writable location, so a job never overwrites a table it is reading. The
index is partitioned by ``published_day``: a day filter prunes whole folders.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from . import schemas as S
from .tables import read_optional


class AppendStore:
    """An append-only table: ``read_paths`` plus the writable ``write_path``."""

    schema: T.StructType = S.LEDGER_SCHEMA
    partition_by: tuple[str, ...] = ()

    def __init__(self, spark: SparkSession, read_paths: list[str], write_path: str | None = None):
        self.spark = spark
        self.read_paths = list(read_paths)
        self.write_path = write_path

    def paths(self) -> list[str]:
        extra = [self.write_path] if self.write_path and self.write_path not in self.read_paths else []
        return self.read_paths + extra

    def read(self) -> DataFrame:
        frames = [read_optional(self.spark, p, self.schema) for p in self.paths()]
        if not frames:
            return self.spark.createDataFrame([], self.schema)
        return reduce(lambda a, b: a.unionByName(b), frames)

    def read_written(self) -> DataFrame:
        """Only the rows appended to ``write_path``."""
        if not self.write_path:
            return self.spark.createDataFrame([], self.schema)
        return read_optional(self.spark, self.write_path, self.schema)

    def append(self, rows: DataFrame) -> None:
        if not self.write_path:
            raise ValueError("this store has no writable location")
        out = rows.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields])
        writer = out.write.mode("append")
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        writer.parquet(self.write_path)


class Ledger(AppendStore):
    """Processed paper ids: ``entry_id`` unique, ``processed_at`` as ISO text."""

    schema = S.LEDGER_SCHEMA

    def create(self) -> None:
        """Make the writable ledger as an empty table where there is none yet."""
        if self.write_path:
            self.spark.createDataFrame([], self.schema).coalesce(1).write.mode("ignore").parquet(self.write_path)


class VectorIndex(AppendStore):
    """Index nodes with text, metadata and vector, partitioned by publication day."""

    schema = S.INDEX_SCHEMA
    partition_by = ("published_day",)
