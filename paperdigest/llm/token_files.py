"""Token ids of a corpus in ORC files that can be read in parallel and searched by document.

Rows lie in ascending document order over the files. ORC stores the ids with
its integer run-length encoding, keeps row indexes and Bloom filters on the
document id in each stripe, and lets one task read each stripe; a reader that
asks for some documents skips the stripes and row groups that cannot hold them.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paperdigest.llm.encoding import word_encoder
from paperdigest.llm.tables import text_slices


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text", stripe_mb: int = 64) -> None:
    """Encode every text, append ``end_id`` and write the ids as ORC files under ``path``.

    A null text is stored as the end id alone. Rows with a null id come first;
    repeated rows are stored each. Other columns are not read.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, start = word_encoder(tokenizer), TaskContext.get().partitionId(), 0
        for batch in batches:
            for rows in text_slices(batch, text_col):
                ids = [np.append(x, np.uint32(end_id)) for x in encoder.encode(rows.column(text_col))]
                sizes = np.fromiter(map(len, ids), dtype=np.int64, count=len(ids))
                ends = np.cumsum(sizes)
                tokens = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(np.concatenate(ids).astype(np.int32)))
                yield pa.record_batch(
                    [rows.column(id_col), pa.array(np.full(len(ids), part, dtype=np.int32)), pa.array(start + ends - sizes), pa.array(sizes), tokens],
                    names=[id_col, "part", "part_start", "n_tokens", "tokens"],
                )
                start += int(ends[-1])

    kind = docs.schema[id_col].dataType.simpleString()
    ordered = docs.select(id_col, text_col).repartitionByRange(id_col).sortWithinPartitions(id_col, text_col)
    (
        ordered.mapInArrow(encode, f"`{id_col}` {kind}, part int, part_start long, n_tokens long, tokens array<int>")
        .write.option("orc.bloom.filter.columns", id_col)
        .option("orc.bloom.filter.fpp", 0.01)
        .option("orc.create.index", True)
        .option("orc.row.index.stride", 10_000)
        .option("orc.stripe.size", stripe_mb << 20)
        .orc(path)
    )


def read_token_files(spark: SparkSession, path: str, ids: list | None = None, id_col: str = "doc_id") -> DataFrame:
    """The stored rows; with ``ids`` only those documents, found through the stripes' indexes and Bloom filters."""
    stored = spark.read.orc(path)
    return stored if ids is None else stored.filter(F.col(id_col).isin(ids))


def token_positions(stored: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Where each stored document lies in the corpus-wide run of ids, with a checksum of its ids.

    ``start`` counts the ids of all documents before it. The parts' lengths
    (one row for each write task) are summed first, from one narrow column.
    """

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = batch.column("tokens")
            ids, edges = tokens.values.to_numpy().astype("<u4"), tokens.offsets.to_numpy()
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(edges, edges[1:])]
            yield pa.record_batch(
                [batch.column(id_col), batch.column("part"), batch.column("part_start"), pa.array(np.diff(edges), pa.int64()), pa.array(sums, pa.int64())],
                names=[id_col, "part", "part_start", "n_tokens", "ids_crc32"],
            )

    before = F.sum("part_tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = stored.groupBy("part").agg(F.sum("n_tokens").alias("part_tokens")).select("part", F.coalesce(before, F.lit(0)).alias("before"))
    kind = stored.schema[id_col].dataType.simpleString()
    checked = stored.select(id_col, "part", "part_start", "tokens").mapInArrow(
        check, f"`{id_col}` {kind}, part int, part_start long, n_tokens long, ids_crc32 long"
    )
    return checked.join(F.broadcast(parts), "part").select(id_col, (F.col("before") + F.col("part_start")).alias("start"), "n_tokens", "ids_crc32")
