"""Running array code over the texts of a table in Python workers, a bounded number of bytes at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tuneframe.llm.frames import coalesce_to_empty
from tuneframe.session import ship_package

SLICE_BYTES = 1 << 20


def map_texts(
    documents: DataFrame,
    compute: Callable[[pa.Array], dict],
    columns: str,
    keep: Sequence[str] = (),
) -> DataFrame:
    """`doc_id`, the columns to `keep`, and the `columns` that `compute` derives from the texts. Nothing is shuffled.

    `compute` gets whole texts, about `SLICE_BYTES` of them or one longer one, with null as empty. It returns a
    sequence per column. Unless there is one result per text, it adds `row`: the text that each result belongs to.
    """
    ship_package(documents.sparkSession)
    kept = ["doc_id", *keep]
    texts = documents.select(
        F.col("doc_id").cast("long"),
        *keep,
        F.make_valid_utf8(coalesce_to_empty("text")),
    )
    texts = texts.toDF(*kept, "text")
    fields = StructType(
        [*(texts.schema[name] for name in kept), *StructType.fromDDL(columns)]
    )
    schema = to_arrow_schema(fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _slice_batch(batch):
                found = compute(part["text"])
                rows = pa.array(found.pop("row", range(len(part))), pa.int64())
                yield pa.RecordBatch.from_pydict(
                    {name: part[name].take(rows) for name in kept} | found, schema
                )

    return texts.mapInArrow(run, fields)


def rows_to_columns(rows: list[tuple], *names: str) -> dict[str, list]:
    """Result rows in the form that `map_texts` takes."""
    return {name: [row[i] for row in rows] for i, name in enumerate(names)}


def to_python_strings(values: pa.Array) -> list:
    """Arrow strings or bytes as Python objects; far quicker than `to_pylist`."""
    return values.to_numpy(zero_copy_only=False).tolist()


def _slice_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    filled = (
        np.cumsum(pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64)
        // SLICE_BYTES
    )
    _, starts, lengths = np.unique(filled, return_index=True, return_counts=True)
    return map(batch.slice, starts, lengths)
