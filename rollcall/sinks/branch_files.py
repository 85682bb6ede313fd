"""Write exactly one ordered file per branch, and read those files back.

Spark's built-in writers would shuffle a whole branch to one task to sort and format it. Here each record
carries its position in the file, so every task stages its own runs of consecutive records without a shuffle.
One task per file then only concatenates the staged parts. Their byte ranges are stored as *segments*,
which allows parallel reads even though cells may contain line breaks.

Records stay in Arrow buffers for both reads and writes; Python handles only parts, segments and files.
"""

import shutil
from collections.abc import Iterator
from itertools import pairwise
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import csv
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    inline,
    lit,
    sort_array,
    struct,
    when,
)

from rollcall.functions.text import BYTE_ORDER_MARK
from rollcall.sinks.task_files import create_file, open_file
from rollcall.sinks.task_rows import map_batches, map_rows, repartition_across_cores
from rollcall.storage.folders import qualify_path
from rollcall.storage.scratch import create_scratch_path
from rollcall.storage.versions import VersionedFolder

FILE_FIELDS = "file_name string, path string, segments array<struct<first_record bigint, start bigint, size bigint>>"
FILES_SCHEMA = f"branch_id bigint, {FILE_FIELDS}"
PARTS_SCHEMA = "branch_id bigint, file_name string, first_record bigint, path string"

_RECORD_KEY = ("branch_id", "file_name", "record_no")
_COPY_BUFFER_BYTES = 2**20


def encode_lines(lines: DataFrame) -> DataFrame:
    """Convert ``branch_id, file_name, record_no, line`` rows to records with the UTF-8 line in ``content``.

    Record 0 is prefixed with a byte-order mark (BOM) so that spreadsheets detect the encoding.
    """
    text = concat(
        when(col("record_no") == 0, BYTE_ORDER_MARK).otherwise(""), "line", lit("\r\n")
    )
    return lines.select(*_RECORD_KEY, text.cast("binary").alias("content"))


def stage_records(records: DataFrame, folder: str) -> DataFrame:
    """Lazily write each run of consecutive records to a part file, returning one row per part.

    The output is correct for any partitioning, but co-locating consecutive records produces the fewest parts.
    """
    folder = qualify_path(records.sparkSession, folder)

    def stage_batch(batch: pa.RecordBatch) -> Iterator[list[dict]]:
        parts = []
        for run in _split_consecutive_runs(batch):
            path = f"{folder}/{uuid4().hex}.part"
            (content,) = pc.binary_join(
                pa.ListArray.from_arrays([0, run.num_rows], run["content"]), b""
            )
            with create_file(path) as part:
                part.write(content.as_buffer())
            (first_key,) = run.select(_RECORD_KEY).slice(0, 1).to_pylist()
            parts.append(
                first_key | {"first_record": first_key["record_no"], "path": path}
            )
        yield parts

    return map_batches(
        records.sortWithinPartitions(*_RECORD_KEY), stage_batch, PARTS_SCHEMA
    )


def group_parts_by_file(parts: DataFrame, *extra_keys: str) -> DataFrame:
    """Return one row per file and ``extra_keys`` with its sorted ``parts``, partitioned across all cores."""
    keys = ["branch_id", "file_name", *extra_keys]
    sorted_parts = sort_array(collect_list(struct("first_record", "path")))
    return (
        repartition_across_cores(parts, *keys)
        .groupBy(*keys)
        .agg(sorted_parts.alias("parts"))
    )


def file_path(folder: str, file: dict) -> str:
    return f"{folder}/branch_id={file['branch_id']}/{file['file_name']}"


def concatenate_parts(parts: list[dict], output_stream: pa.NativeFile) -> list[dict]:
    """Append staged parts to an open file and return their segments."""
    segments = []
    for part in parts:
        start = output_stream.tell()
        with open_file(part["path"]) as part_stream:
            shutil.copyfileobj(part_stream, output_stream, _COPY_BUFFER_BYTES)
        segments.append(
            {
                "first_record": part["first_record"],
                "start": start,
                "size": output_stream.tell() - start,
            }
        )
    return segments


def write_by_branch(records: DataFrame, folder: str) -> DataFrame:
    """Write records to ``<folder>/version=<n>/branch_id=<id>/<file_name>`` and return the file index.

    Each call creates a new version containing only these files. It replaces the previous version once complete.
    """
    spark = records.sparkSession
    with VersionedFolder(spark, qualify_path(spark, folder)).new_version() as version:

        def assemble_file(file: dict) -> list[dict]:
            with create_file(path := file_path(version, file)) as output_stream:
                return [
                    file
                    | {
                        "path": path,
                        "segments": concatenate_parts(file["parts"], output_stream),
                    }
                ]

        files = group_parts_by_file(
            stage_records(records, create_scratch_path(spark, "parts"))
        )
        map_rows(files, assemble_file, FILES_SCHEMA).write.parquet(
            f"{version}/_index/files"
        )
    return spark.read.schema(FILES_SCHEMA).parquet(f"{version}/_index/files")


def read_csv_records(files: DataFrame) -> DataFrame:
    """Parse the CSV files described by ``path`` and ``segments``.

    Returns one row per record with the file's other columns plus ``record_no``, ``cells`` and ``has_bom``.
    """
    metadata_columns = [
        name for name in files.columns if name not in ("path", "segments")
    ]
    segments = repartition_across_cores(
        files.select(*metadata_columns, "path", inline("segments")), "path", "start"
    )

    def decode_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index, segment in enumerate(batch.to_pylist()):
                cells, has_bom = _read_segment(segment)
                metadata = batch.select(metadata_columns).take(
                    np.full(len(cells), row_index)
                )
                record_numbers = segment["first_record"] + np.arange(len(cells))
                bom_flags = pa.repeat(has_bom, len(cells))
                names = [*metadata_columns, "record_no", "cells", "has_bom"]
                yield pa.record_batch(
                    [*metadata.columns, record_numbers, cells, bom_flags], names=names
                )

    schema = f"{files.select(*metadata_columns).schema.toDDL()}, record_no bigint, cells array<string>, has_bom boolean"
    return segments.mapInArrow(decode_segments, schema)


def _split_consecutive_runs(batch: pa.RecordBatch) -> list[pa.RecordBatch]:
    branch_ids = batch["branch_id"].to_numpy()
    record_numbers = batch["record_no"].to_numpy()
    file_ids = batch["file_name"].dictionary_encode().indices.to_numpy()
    is_consecutive = (
        (branch_ids[1:] == branch_ids[:-1])
        & (file_ids[1:] == file_ids[:-1])
        & (record_numbers[1:] == record_numbers[:-1] + 1)
    )
    boundaries = [0, *(np.flatnonzero(~is_consecutive) + 1), batch.num_rows]
    return [batch[start:end] for start, end in pairwise(boundaries) if start < end]


def _read_segment(segment: dict) -> tuple[pa.ListArray, bool]:
    bom = BYTE_ORDER_MARK.encode()
    with open_file(segment["path"]) as file:
        has_bom = file.read(len(bom)) == bom
        # The reader strips one leading BOM. Prepend one to mid-file segments to preserve a BOM that is cell data.
        data = (bom if segment["start"] else b"") + file.read_at(
            segment["size"], segment["start"]
        )
    read_options = csv.ReadOptions(
        autogenerate_column_names=True, block_size=len(data) + 1, use_threads=False
    )
    parse_options = csv.ParseOptions(newlines_in_values=True, ignore_empty_lines=False)
    names = csv.open_csv(
        pa.BufferReader(data), read_options, parse_options
    ).schema.names
    convert_options = csv.ConvertOptions(column_types=dict.fromkeys(names, pa.string()))
    table = csv.read_csv(
        pa.BufferReader(data), read_options, parse_options, convert_options
    )
    column_major = pa.concat_arrays(
        [column.combine_chunks() for column in table.columns]
    )
    row_major = column_major.take(
        np.arange(len(column_major)).reshape(len(names), -1).T.ravel()
    )
    return (
        pa.ListArray.from_arrays(np.arange(table.num_rows + 1) * len(names), row_major),
        has_bom,
    )
