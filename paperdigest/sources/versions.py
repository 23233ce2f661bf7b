"""A vector index whose changes appear all at once.

Every change is written to a folder of its own, split by publication day. It
becomes visible when one row is added to the table of publications: that row
says which days the new folder stands for. Until then, and also when a job stops
half-way, readers see the index as it was. Days that a change does not touch keep
the files they have.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from . import schemas as S
from .tables import is_missing_path, read_declared

PUBLICATIONS = "number long, version string, complete boolean, replaced array<date>, held array<date>"


@dataclass
class Contents:
    """Where the visible nodes are: the version that holds each day, and the days taken from the base tables."""

    number: int = 0
    days: dict[dt.date, str] = field(default_factory=dict)
    base: bool = True
    replaced: set[dt.date] = field(default_factory=set)


class VersionedIndex:
    """Index nodes under ``root``; ``base_paths`` are read-only tables that count until their days are replaced."""

    def __init__(self, spark: SparkSession, root: str, base_paths: list[str] | tuple = ()):
        self.spark, self.root, self.base_paths = spark, root.rstrip("/"), list(base_paths)

    def contents(self) -> Contents:
        """What is published; one row for each publication is read, never the nodes."""
        found = Contents()
        try:
            log = self.spark.read.schema(PUBLICATIONS).parquet(f"{self.root}/publications").orderBy("number", "version").collect()
        except AnalysisException as err:
            if not is_missing_path(err):
                raise
            return found
        for entry in log:
            if entry["complete"]:
                found.days, found.base = {}, False
            found.replaced |= set(entry["replaced"])
            found.days = {d: v for d, v in found.days.items() if d not in entry["replaced"]} | dict.fromkeys(entry["held"], entry["version"])
            found.number = entry["number"]
        return found

    def read(self) -> DataFrame:
        """All visible nodes."""
        found, names = self.contents(), [f.name for f in S.INDEX_SCHEMA.fields]
        frames = []
        if found.base:
            stale = F.coalesce(F.col("published_day").isin(sorted(found.replaced)), F.lit(False))
            frames = [read_declared(self.spark, path, S.INDEX_SCHEMA).filter(~stale) for path in self.base_paths]
        if found.days:
            folders = [f"{self.root}/nodes/version={version}/published_day={day}" for day, version in sorted(found.days.items())]
            stored = self.spark.read.schema(T.StructType([*S.INDEX_SCHEMA.fields, T.StructField("version", S.STR)]))
            frames.append(stored.option("basePath", f"{self.root}/nodes").parquet(*folders).select(*names))
        return reduce(DataFrame.unionByName, frames) if frames else self.spark.createDataFrame([], S.INDEX_SCHEMA)

    def write(self, nodes: DataFrame) -> str:
        """Write ``nodes``, which must have a publication day, as a version that nobody sees yet."""
        version = uuid.uuid4().hex
        rows = nodes.select(*[F.col(f.name).cast(f.dataType) for f in S.INDEX_SCHEMA.fields])
        rows.write.partitionBy("published_day").parquet(f"{self.root}/nodes/version={version}")
        return version

    def publish(self, version: str, replaced: list[dt.date] | None = None) -> None:
        """Let ``version`` stand for the days ``replaced``, or for the whole index."""
        written = self.spark.read.schema(S.INDEX_SCHEMA).parquet(f"{self.root}/nodes/version={version}")
        held = [row[0] for row in written.select("published_day").distinct().collect()]
        entry = (self.contents().number + 1, version, replaced is None, replaced or [], held)
        self.spark.createDataFrame([entry], PUBLICATIONS).coalesce(1).write.mode("append").parquet(f"{self.root}/publications")
