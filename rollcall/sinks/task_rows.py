"""Apply Python functions to rows that each represent an expensive unit of work, such as a file or a message."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def repartition_across_cores(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition to use every core. Spark sizes partitions by bytes, so it would put these small rows in one task."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *keys)


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Iterable[list[dict]]], schema: str
) -> DataFrame:
    """Apply ``func`` to each Arrow batch and flatten the resulting row lists. Fields not in ``schema`` are ignored."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for result in func(batch):
                yield pa.RecordBatch.from_pylist(result, arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_rows(
    df: DataFrame, func: Callable[[dict], list[dict]], schema: str
) -> DataFrame:
    """Apply ``func`` to each row and flatten the results."""
    return map_batches(df, lambda batch: map(func, batch.to_pylist()), schema)
