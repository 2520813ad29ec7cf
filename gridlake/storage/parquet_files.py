"""Write many small, explicitly named Parquet files and count their rows on the executors.

Spark's writer overwrites partitions sequentially in a single thread, and its scan collects the full
file listing on the driver. With one folder per round, both cost far more than processing the data.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby, islice, pairwise
from operator import itemgetter
from uuid import uuid4

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from gridlake.storage.scratch import staged
from gridlake.storage.trees import FileTree


def is_data_file() -> Column:
    """Return a predicate on relative `path` and `size` matching the files Spark would scan."""
    return ~col("path").rlike(r"(^|/)(\.|_[^=/]*(/|$))") & (col("size") > 0)


def write_files(tree: FileTree, df: DataFrame) -> DataFrame:
    """Write each row of `df` to the file named in its `path` column and return each file's `path`.

    All rows for a file must be contiguous within one partition. Files are renamed into place only
    once complete, so task retries and reruns are idempotent.
    """
    fs, root = tree.store, tree.root

    def split_by_path(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[str, pa.RecordBatch]]:
        for batch in batches:
            paths = pc.run_end_encode(batch["path"])
            records = batch.drop_columns("path")
            spans = pairwise([0, *paths.run_ends.to_pylist()])
            for path, (start, end) in zip(paths.values.to_pylist(), spans):
                yield path, records[start:end]

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs.create_dir(attempt_dir := f"{staging_dir}/{uuid4().hex}")
        for path, group in groupby(split_by_path(batches), itemgetter(0)):
            buffer = pa.BufferOutputStream()
            table = pa.Table.from_batches(map(itemgetter(1), group))
            pq.write_table(table, buffer, store_schema=False)
            staging_path = f"{attempt_dir}/{uuid4().hex}"
            target_path = f"{root}/{path}"
            with fs.open_output_stream(staging_path, compression=None) as stream:
                stream.write(buffer.getvalue())
            fs.create_dir(target_path.rpartition("/")[0])
            fs.move(staging_path, target_path)
            yield pa.record_batch([pa.array([path], pa.string())], ["path"])

    with tree.drafts() as staging_dir:
        return staged(df.mapInArrow(write_partition, "path string"))


def value_counts(tree: FileTree, files_df: DataFrame, column: str) -> DataFrame:
    """Return the distinct `values` of a string column and their row `counts`, per file."""
    fs, root = tree.store, tree.root
    schema = pa.schema({"values": pa.string(), "counts": pa.int64()})

    def count_file_values(path: str) -> list[dict]:
        with fs.open_input_file(f"{root}/{path}") as file:
            table = pq.ParquetFile(file).read([column], use_threads=False)
        return [
            entry
            for array in table.columns
            for entry in array.value_counts().to_pylist()
        ]

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths = (path for batch in batches for path in batch["path"].to_pylist())
        counts = (row for path in paths for row in count_file_values(path))
        while chunk := list(islice(counts, 10_000)):
            yield pa.RecordBatch.from_pylist(chunk, schema)

    return files_df.select("path").mapInArrow(
        count_partition, "values string, counts bigint"
    )
