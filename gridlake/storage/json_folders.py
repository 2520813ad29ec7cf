"""Write records as JSON Lines into `year=` and `round=` partition folders.

Output is partitioned by `partition_cols`. `bound` is an upper bound on the rows per partition
folder. Where None is allowed, it means the bound is unknown and any partition may be very large.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import datetime
from itertools import groupby, islice
from operator import itemgetter
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileType
from pyarrow.json import ParseOptions, ReadOptions, read_json
from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    length,
    lit,
    replace,
    struct,
    to_json,
    url_encode,
    when,
)

from gridlake.functions.paths import (
    JSON_LINES_MARKER,
    is_json_lines_file,
    format_timestamp,
)
from gridlake.operators.partitioning import get_max_group_rows, get_shuffle_partitions
from gridlake.storage.files import NO_CHECKSUM_OPTIONS, NO_SUCCESS_MARKER_OPTIONS
from gridlake.storage.scratch import passing_stages, staged
from gridlake.storage.trees import FileTree

# Landing files are read whole, so cap their size even for the largest race.
RECORDS_PER_FILE = 20_000

_ROWS_PER_BATCH = 10_000

_JSON_FORMAT_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def append_version(
    rows: DataFrame,
    folder: str,
    partition_cols: Sequence[str],
    bound: int | None,
    ingested_at: datetime,
) -> None:
    """Append `rows` to `folder` as new files named after the ingestion timestamp.

    Spark's writer commits partitions sequentially in a single thread and, without Hadoop's native
    library, spawns a process per file and folder. If PyArrow supports the file system, tasks
    therefore write staging files directly, which are committed once all tasks have succeeded.
    """
    spark = rows.sparkSession
    basename = f"{format_timestamp(ingested_at)}{JSON_LINES_MARKER}"
    if partition_cols and (tree := FileTree.if_reachable(spark, folder)):
        with passing_stages(spark), tree.drafts() as staging_dir:
            _commit_files(
                staged(
                    _drafted(
                        _to_json_lines(rows, partition_cols, bound),
                        tree,
                        staging_dir,
                        basename,
                    )
                ),
                tree,
            )
    else:
        writer = (
            _build_writer(rows, partition_cols, bound)
            .options(**NO_SUCCESS_MARKER_OPTIONS)
            .mode("append")
        )
        writer.option("mapreduce.output.basename", basename).json(folder)


def overwrite_folder(
    rows: DataFrame, folder: str, partition_cols: Sequence[str], bound: int
) -> None:
    """Overwrite all of `folder`, so that no stale partitions remain."""
    writer = _build_writer(rows, partition_cols, bound).option(
        "partitionOverwriteMode", "static"
    )
    writer.mode("overwrite").json(folder)


def count_records_by_key(tree: FileTree, files: DataFrame, key: str) -> DataFrame:
    """Return the record `count` for each `path` and value of the integer field `key`.

    Each file is counted by the task that reads it, so no content is transferred. A file that is
    not in the `append_version` format yields one row with a null count and needs a full parser.
    """
    fs, root = tree.store, tree.root
    schema = pa.schema({"path": pa.string(), key: pa.int64(), "count": pa.int64()})

    def parse_keys(content: bytes) -> pa.ChunkedArray | None:
        # Reject unquoted NaN and Infinity and extra whitespace between records, which Arrow accepts.
        non_finite_tokens = (token for token in (b"NaN", b"Inf") if token in content)
        is_quoted = all(
            content.count(token) == content.count(b'"' + token)
            for token in non_finite_tokens
        )
        if not (is_quoted and content.startswith(b"{") and content.endswith(b"}\n")):
            return None
        line_count = content.count(b"\n")
        if content.count(b"}\n{") != line_count - 1:
            return None
        parse_options = ParseOptions(
            pa.schema({key: pa.int64()}), unexpected_field_behavior="ignore"
        )
        try:
            table = read_json(
                pa.BufferReader(content), ReadOptions(use_threads=False), parse_options
            )
        except pa.ArrowInvalid:
            return None
        return table[key] if len(table) == line_count else None

    def count_file_records(path: str, is_lines: bool) -> list[dict]:
        if is_lines:
            with fs.open_input_file(f"{root}/{path}") as file:
                keys = parse_keys(file.read())
            if keys is not None:
                key_counts = pc.value_counts(keys).to_pylist()
                return [
                    {"path": path, key: entry["values"], "count": entry["counts"]}
                    for entry in key_counts
                ]
        return [{"path": path}]

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for file in batch.to_pylist()
            for row in count_file_records(**file)
        )
        while chunk := list(islice(rows, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, schema)

    flagged_df = files.select("path", is_json_lines_file("path").alias("is_lines"))
    return flagged_df.mapInArrow(
        count_partition, f"path string, {key} bigint, count bigint"
    )


def _build_writer(
    rows: DataFrame, partition_cols: Sequence[str], bound: int | None
) -> DataFrameWriter:
    writer = _repartition_for_write(rows, partition_cols, bound).write.partitionBy(
        *partition_cols
    )
    return writer.options(
        maxRecordsPerFile=RECORDS_PER_FILE,
        **_JSON_FORMAT_OPTIONS,
        **NO_CHECKSUM_OPTIONS,
    )


def _repartition_for_write(
    rows: DataFrame, partition_cols: Sequence[str], bound: int | None
) -> DataFrame:
    """Repartition so small output partitions get one file and large ones are split across tasks.

    Creating a small partition's folder costs more than writing its data. If Spark sized tasks by
    bytes, a single task would create hundreds of folders.
    """
    if partition_cols and bound is not None and bound <= get_max_group_rows(rows):
        return rows.repartition(get_shuffle_partitions(rows), *partition_cols)
    return rows.hint("rebalance", *partition_cols)


def _to_json_lines(
    rows: DataFrame, partition_cols: Sequence[str], bound: int | None
) -> DataFrame:
    """Return each record's `subfolder` and JSON `line`, clustered by subfolder within each task."""
    record = to_json(
        struct(*(name for name in rows.columns if name not in partition_cols)),
        _JSON_FORMAT_OPTIONS,
    )
    sorted_df = _repartition_for_write(
        rows, partition_cols, bound
    ).sortWithinPartitions(*partition_cols)
    return sorted_df.select(
        concat_ws("/", *map(_format_partition_segment, partition_cols)).alias(
            "subfolder"
        ),
        concat(record, lit("\n")).cast("binary").alias("line"),
    )


def _format_partition_segment(level: str) -> Column:
    """Build the Hive-style folder name `level=value`, escaped so Spark can read the value back."""
    value = replace(url_encode(col(level).cast("string")), lit("+"), lit("%20"))
    default_partition = lit("__HIVE_DEFAULT_PARTITION__")
    return concat(
        lit(f"{level}="), when(length(level) > 0, value).otherwise(default_partition)
    )


def _drafted(lines: DataFrame, tree: FileTree, drafts: str, name: str) -> DataFrame:
    """Write `lines` to the staging folder `drafts` and return each file's `draft` and `target` path.

    Only successful task attempts return rows, so files from other attempts are never committed.
    """
    fs = tree.store
    root = tree.root
    records_per_file = RECORDS_PER_FILE

    def split_by_file(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[str, int, pa.Buffer]]:
        """Yield (subfolder, file index within the subfolder, bytes) for consecutive lines."""
        current_subfolder, row_count = None, 0
        for batch in batches:
            line_array = batch["line"].cast(pa.large_binary())
            _, offsets, data = line_array.buffers()
            offsets = np.frombuffer(offsets, dtype=np.int64)[line_array.offset :]
            runs = pc.run_end_encode(batch["subfolder"])
            start = 0
            for subfolder, end in zip(
                runs.values.to_pylist(), runs.run_ends.to_pylist()
            ):
                if subfolder != current_subfolder:
                    current_subfolder, row_count = subfolder, 0
                while start < end:
                    stop = min(
                        end, start + records_per_file - row_count % records_per_file
                    )
                    yield subfolder, row_count // records_per_file, data[
                        offsets[start] : offsets[stop]
                    ]
                    start, row_count = stop, row_count + stop - start

    def write_staging_files(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        fs.create_dir(attempt_dir := f"{drafts}/{uuid4().hex}")
        for (subfolder, _), group in groupby(split_by_file(batches), itemgetter(0, 1)):
            fs.create_dir(f"{root}/{subfolder}")
            filename = f"{name}-{uuid4().hex}.json"
            with fs.open_output_stream(
                f"{attempt_dir}/{filename}", compression=None
            ) as stream:
                for _, _, content in group:
                    stream.write(content)
            yield {
                "draft": f"{attempt_dir}/{filename}",
                "target": f"{root}/{subfolder}/{filename}",
            }

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = write_staging_files(batches)
        while chunk := list(islice(files, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk)

    return lines.mapInArrow(write_partition, "draft string, target string")


def _commit_files(files: DataFrame, tree: FileTree) -> None:
    """Move each `draft` to its `target`, skipping files moved by an earlier task attempt."""
    fs = tree.store

    def move_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.to_pylist():
                if fs.get_file_info(file["target"]).type == FileType.NotFound:
                    fs.move(file["draft"], file["target"])
            yield batch

    files.mapInArrow(move_files, files.schema).write.format("noop").mode(
        "overwrite"
    ).save()
