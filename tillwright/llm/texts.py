"""Passing documents to Python in Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Bytes of text handed over at once; a single longer text comes alone.
CHUNK_BYTES = 4 << 20


def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds at most ``CHUNK_BYTES`` of text, or one row."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch.column("text")).to_numpy(zero_copy_only=False).astype("int64"))
        start = 0
        while start < len(ends):
            limit = (ends[start - 1] if start else 0) + CHUNK_BYTES
            stop = max(start + 1, int(np.searchsorted(ends, limit, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def texts_of(batch: pa.RecordBatch) -> list[bytes]:
    """The texts of a batch in UTF-8."""
    return batch.column("text").cast(pa.binary()).to_pylist()


def with_results(docs: DataFrame, function: Callable[[list[bytes]], dict[str, object]], schema: str,
                 keep: list[str] | None = None) -> DataFrame:
    """Apply ``function`` to lists of UTF-8 texts, keeping each document's row beside its results.

    ``function`` returns equally long columns in the order of ``schema``.
    The result has the input row, or its columns ``keep``, as the struct
    ``row``, so that no input column can clash with a new one.  NULL texts
    are passed as empty.
    """
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in keep or docs.columns)).alias("row"),
                       F.coalesce("text", F.lit("")).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            made = function(texts_of(batch))
            columns = [v if isinstance(v, pa.Array) else pa.array(v) for v in made.values()]
            yield pa.RecordBatch.from_arrays([batch.column("row"), *columns], names=["row", *made])

    made = T.StructType.fromDDL(schema)
    return rows.mapInArrow(run, T.StructType([rows.schema["row"], *made.fields]))


def map_texts(docs: DataFrame, function: Callable[[list[bytes]], dict[str, object]], schema: str) -> DataFrame:
    """As :func:`with_results`, but only ``doc_id`` and the results are returned."""
    made = with_results(docs.select("doc_id", "text"), function, schema)
    return made.select("row.doc_id", *made.columns[1:])
