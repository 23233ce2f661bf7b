"""Readers for the landed tables, each checked against its declared schema.

A reader never guesses: a column that is missing or has another type fails
the job before any row is read. Only the declared columns are selected, so the
Parquet scan reads nothing else (column pruning starts here).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from . import schemas as S


class SchemaMismatch(ValueError):
    """A landed table does not have the declared columns and types."""


def _strip_nullability(dtype: T.DataType) -> T.DataType:
    if isinstance(dtype, T.StructType):
        return T.StructType([T.StructField(f.name, _strip_nullability(f.dataType)) for f in dtype.fields])
    if isinstance(dtype, T.ArrayType):
        return T.ArrayType(_strip_nullability(dtype.elementType))
    if isinstance(dtype, T.MapType):
        return T.MapType(_strip_nullability(dtype.keyType), _strip_nullability(dtype.valueType))
    return dtype


def check_schema(actual: T.StructType, declared: T.StructType, what: str) -> None:
    """Raise :class:`SchemaMismatch` unless every declared field is present with its type."""
    fields = {f.name: f.dataType for f in actual.fields}
    problems = []
    for field in declared.fields:
        if field.name not in fields:
            problems.append(f"missing column {field.name}")
        elif _strip_nullability(fields[field.name]) != _strip_nullability(field.dataType):
            problems.append(
                f"column {field.name} is {fields[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{what}: " + "; ".join(problems))


def read_declared(spark: SparkSession, path: str, declared: T.StructType) -> DataFrame:
    """Read Parquet at ``path`` and return exactly the declared columns."""
    df = spark.read.parquet(path)
    check_schema(df.schema, declared, path)
    return df.select(*[f.name for f in declared.fields])


def read_optional(spark: SparkSession, path: str, declared: T.StructType) -> DataFrame:
    """Like :func:`read_declared`, but a path that does not exist reads as an empty table.

    Any other read error (unreadable files, wrong schema) still fails the job.
    """
    try:
        return read_declared(spark, path, declared)
    except AnalysisException as err:
        if is_missing_path(err):
            return spark.createDataFrame([], declared)
        raise


def is_missing_path(err: AnalysisException) -> bool:
    condition = getattr(err, "getCondition", None) or getattr(err, "getErrorClass", None)
    name = condition() if condition else None
    return name == "PATH_NOT_FOUND" or "Path does not exist" in str(err)


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` in a folder of landed tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    return read_declared(spark, path, S.FEED_SCHEMA)


def read_fetch_runs(spark: SparkSession, path: str) -> DataFrame:
    return read_declared(spark, path, S.FETCH_RUNS_SCHEMA)


def read_queries(spark: SparkSession, path: str) -> DataFrame:
    return read_declared(spark, path, S.QUERIES_SCHEMA)


def read_outputs(spark: SparkSession, path: str) -> DataFrame:
    return read_declared(spark, path, S.OUTPUTS_SCHEMA)


def read_glossary(spark: SparkSession, path: str) -> DataFrame:
    return read_declared(spark, path, S.GLOSSARY_SCHEMA)


class Tables:
    """The landed tables of one folder, read lazily by name."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def path(self, name: str) -> str:
        return table_path(self.folder, name)

    def feed(self) -> DataFrame:
        return read_feed(self.spark, self.path("feed_entries"))

    def fetch_runs(self) -> DataFrame:
        return read_fetch_runs(self.spark, self.path("fetch_runs"))

    def ledger(self) -> DataFrame:
        return read_optional(self.spark, self.path("processed_ledger"), S.LEDGER_SCHEMA)

    def index(self) -> DataFrame:
        return read_declared(self.spark, self.path("index_nodes"), S.INDEX_SCHEMA)

    def queries(self) -> DataFrame:
        return read_queries(self.spark, self.path("retrieval_queries"))

    def outputs(self) -> DataFrame:
        return read_outputs(self.spark, self.path("llm_outputs"))

    def glossary(self) -> DataFrame:
        return read_glossary(self.spark, self.path("glossary_terms"))

    def report_nodes(self) -> DataFrame:
        return read_declared(self.spark, self.path("report_nodes"), S.REPORT_NODES_SCHEMA)

    def model_answers(self) -> DataFrame:
        return read_declared(self.spark, self.path("model_answers"), S.MODEL_ANSWERS_SCHEMA)

    def post_answers(self) -> DataFrame:
        return read_declared(self.spark, self.path("post_answers"), S.POST_ANSWERS_SCHEMA)

    def phrases(self) -> DataFrame:
        return read_declared(self.spark, self.path("glossary_phrases"), S.PHRASES_SCHEMA)
