"""Apply NumPy and Arrow functions to a column in size-bounded chunks of rows."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHUNK_SIZE = 2**20

_SMALL_BYTES_PER_CORE = 4 * 2**20


def quoted_col(name: str) -> Column:
    """Return a backtick-quoted column reference, so the name may contain dots."""
    return col("`" + name.replace("`", "``") + "`")


def text_or_empty(name: str) -> Column:
    """Cast a column to string, replacing nulls with an empty string."""
    return coalesce(quoted_col(name).cast("string"), lit(""))


def utf8_bytes(name: str) -> Column:
    return text_or_empty(name).cast("binary")


def flatten(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null texts, and their start offsets followed by the final end offset."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def code_point_offsets(data: np.ndarray, byte_offsets: np.ndarray) -> np.ndarray:
    """Convert byte offsets in UTF-8 ``data`` to code point offsets."""
    continuations = np.flatnonzero((data & 0xC0) == 0x80)
    return byte_offsets - np.searchsorted(continuations, byte_offsets)


def chunk_slices(sizes: np.ndarray, chunk_size: int = CHUNK_SIZE) -> list[slice]:
    """Split items into contiguous slices that exceed ``chunk_size`` by at most one item."""
    chunk_ids = lengths_to_offsets(sizes + 1)[:-1] // chunk_size
    boundaries = [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)), len(sizes)]
    return [slice(start, end) for start, end in pairwise(boundaries)]


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition inputs that are too small to give each core a file split. Larger inputs are not shuffled."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    estimated_bytes = int(
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    return (
        df.repartition(cores) if estimated_bytes < cores * _SMALL_BYTES_PER_CORE else df
    )


def map_values(
    df: DataFrame,
    value: Column,
    func: Callable[[pa.Array], Sequence],
    schema: str,
    keep: Sequence[str],
    chunk_size: int = CHUNK_SIZE,
) -> DataFrame:
    """Map each row to its ``keep`` columns followed by the ``schema`` columns, which replace any of the same name.

    ``func`` receives the non-null binary or array values of ``value`` in chunks of about ``chunk_size`` bytes or
    elements; values are never split. It must return one list, NumPy array or Arrow array per ``schema`` column.
    """
    added_schema = StructType.fromDDL(schema)
    arrow_types = to_arrow_schema(added_schema).types
    added_names = {name.lower() for name in added_schema.names}
    passthrough_cols = [
        quoted_col(name) for name in keep if name.lower() not in added_names
    ]
    output_schema = StructType([*df.select(*passthrough_cols).schema, *added_schema])
    output_names = output_schema.names

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.columns[-1]
            sizes = (
                pc.list_value_length(values)
                if pa.types.is_list(values.type)
                else pc.binary_length(values)
            )
            for chunk in chunk_slices(sizes.to_numpy(), chunk_size):
                computed = zip(func(values[chunk]), arrow_types, strict=True)
                arrays = [
                    pa.array(column, arrow_type) for column, arrow_type in computed
                ]
                yield pa.record_batch(
                    [*batch[chunk].columns[:-1], *arrays], names=output_names
                )

    input_cols = (
        column.alias(f"input_{index}")
        for index, column in enumerate([*passthrough_cols, value])
    )
    return (
        ensure_min_parallelism(df)
        .select(*input_cols)
        .mapInArrow(process_batches, output_schema)
    )
