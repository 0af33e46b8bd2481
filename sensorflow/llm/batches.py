"""Text functions applied to a DataFrame in Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

# Text handed to one call of a function, unless a single text is longer.
SLICE_BYTES = 4 << 20

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "binary": pa.binary(),
    "array<int>": pa.list_(pa.int32()),
    "array<bigint>": pa.list_(pa.int64()),
    "array<double>": pa.list_(pa.float64()),
    "array<string>": pa.list_(pa.string()),
    "array<struct<start:int,end:int>>": pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])),
    "array<struct<start:bigint,length:bigint,period:bigint>>": pa.list_(
        pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
    ),
    "array<struct<item:string,start:int,length:int>>": pa.list_(
        pa.struct([("item", pa.string()), ("start", pa.int32()), ("length", pa.int32())])
    ),
}


def text_slices(batch: pa.RecordBatch, column: int, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of a batch with at most `most` bytes of text, or one row."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + most, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def map_texts(
    df: DataFrame,
    make: Callable[[list[str]], dict[str, object]],
    added: dict[str, str],
    keep: Sequence[str],
    text: str = "text",
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """The columns `keep` of df and those that `make` computes from the texts.

    make gets a list of whole texts (null as "") and returns one value per text for each
    name in `added`, which maps names to SQL types. A kept column with the name of an
    added one gives way to it. Rows stay as they are: none is merged, lost or repeated.
    """
    taken = {name.lower() for name in added}
    kept = [name for name in keep if name.lower() not in taken]
    kinds = dict(df.select(*kept).dtypes)
    schema = ", ".join(f"`{n}` {t}" for n, t in [*kinds.items(), *added.items()])
    types = [(name, ARROW_TYPES[kind]) for name, kind in added.items()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, len(kept), slice_bytes):
                values = make([t or "" for t in part.column(len(kept)).to_pylist()])
                arrays = [part.column(i) for i in range(len(kept))]
                for name, kind in types:
                    value = values[name]
                    arrays.append(value if isinstance(value, pa.Array) else pa.array(value, kind))
                yield pa.RecordBatch.from_arrays(arrays, names=[*kept, *(n for n, _ in types)])

    return df.select(*kept, df[text].cast("string").alias("_text")).mapInArrow(run, schema)
