"""Texts inside Arrow batches: words as bytes, and rewriting a text column by
edits that were found per document."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType


def utf8(column: pa.Array) -> list[bytes]:
    """A text column as bytes, null as empty."""
    return [text or b"" for text in column.cast(pa.large_binary()).to_pylist()]


def split_words(text: bytes) -> tuple[bytes, np.ndarray, np.ndarray]:
    """Words between ASCII white space joined by one space, with the start and end
    of each in the joined bytes. ``bytes.split`` knows ASCII white space only."""
    words = text.split()
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    return b" ".join(words), ends - lengths, ends


def with_row_key(docs: DataFrame, id_col: str, text_col: str) -> tuple[DataFrame, str]:
    """``docs`` with a key of id and text hash, and the key's name, which no column of
    ``docs`` has. It orders like the id and is null where the id is."""
    name = max(docs.columns, key=len) + "_"
    key = F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("hash"))
    return docs.withColumn(name, F.when(F.col(id_col).isNotNull(), key)), name


def rewrite_texts(
    docs: DataFrame,
    edits: DataFrame,
    id_col: str,
    text_col: str,
    rewrite: Callable[..., tuple[bytes, int, int]],
    counts: tuple[str, str],
) -> DataFrame:
    """``docs`` with new texts and two more columns of counts.

    ``edits`` has an id and then what was found for it; ``rewrite`` gets the text
    and these values (None where nothing was found). Columns are handled by
    position, so no name can clash.
    """
    names, width = docs.columns, len(docs.columns)
    at = names.index(text_col)
    left = docs.toDF(*(f"c{i}" for i in range(width)))
    right = edits.toDF("id", *(f"e{i}" for i in range(1, len(edits.columns))))
    joined = left.join(right, F.col(f"c{names.index(id_col)}") == F.col("id"), "left").drop("id")
    schema = StructType([*left.schema.fields, StructField("n0", LongType()), StructField("n1", LongType())])

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = (column.to_pylist() for column in batch.columns[width:])
            new = [rewrite(*row) for row in zip(utf8(batch.column(at)), *found, strict=True)]
            columns = list(batch.columns[:width])
            columns[at] = pa.array([row[0] for row in new], pa.binary()).cast(columns[at].type)
            columns += [pa.array([row[i] for row in new], pa.int64()) for i in (1, 2)]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return joined.mapInArrow(apply, schema).toDF(*names, *counts)
