"""Jobs that profile the landing area and convert it to Parquet."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    map_filter,
    map_from_arrays,
    octet_length,
    replace,
    sha2,
    substring_index,
    when,
)

from gridlake.entities import ENTITIES, LAPS, Entity
from gridlake.functions import paths
from gridlake.functions.casts import with_pushdown_barrier, try_cast_string
from gridlake.functions.json_text import (
    infer_field_types,
    parse_object_array,
    build_string_schema,
)
from gridlake.operators.union import union_all
from gridlake.session import map_concurrently
from gridlake.sources.landing import PACKED_TABLE, Landing
from gridlake.sources.parquet_bronze import open_parquet_bronze
from gridlake.sources.records import (
    add_path_metadata,
    is_loadable,
    repartition_for_parsing,
    parse_text_records,
    typed_records,
    explode_records,
)
from gridlake.storage.database import Database, Target
from gridlake.storage.files import NO_CHECKSUM_OPTIONS, StoragePath
from gridlake.storage.literals import create_local_dataframe
from gridlake.storage.parquet_files import is_data_file, value_counts, write_files
from gridlake.storage.scratch import new_scratch_path, staged
from gridlake.storage.trees import FileTree

log = logging.getLogger(__name__)

TYPE_FAILURES_NAME = "bronze_type_failures"

# Folder layouts that a partitioned write can produce in a single job.
_STANDARD_FOLDER_PATTERN = r"^\w+(/season=[\w-]+)?(/round=[\w-]+)?\z"


def bronze_file_inventory(spark: SparkSession, landing: str) -> DataFrame:
    """List every landed file with its partition values, ingest time, size, status and record count.

    `status` is 'ignored' for non-loadable files, 'broken' if the file is not a single JSON array
    of objects, and otherwise 'empty' or 'ok'.
    """
    return _build_inventory(Landing(spark, landing).files())


def mirror_landing(files: DataFrame, target: str) -> DataFrame:
    """Copy landed `files` byte for byte to `target` and return an inventory of the target.

    Files that already exist are skipped. The result has the file inventory columns plus each
    file's `content_sha256`.
    """
    spark = files.sparkSession
    StoragePath(spark, target).make_folder()
    copied_count = FileTree(spark, target).write(repartition_for_parsing(files))
    log.info("copied %d files to %s", copied_count, target)
    digest = sha2("content", 256).alias("content_sha256")
    return _build_inventory(Landing(spark, target).files(), digest)


def _build_inventory(files: DataFrame, *extra_cols: Column) -> DataFrame:
    # Requesting a nonexistent field makes the parser validate the syntax without retaining values.
    elements = parse_object_array(col("content"), build_string_schema(["_absent"]))
    record_count = col("records")
    status = (
        when(~is_loadable(), "ignored")
        .when(record_count.isNull(), "broken")
        .when(record_count == 0, "empty")
        .otherwise("ok")
    )
    return (
        add_path_metadata(repartition_for_parsing(files))
        .withColumn(
            "records", with_pushdown_barrier(when(is_loadable(), array_size(elements)))
        )
        .select(
            "path",
            "entity",
            "season",
            "round_number",
            "ingested_at",
            octet_length("content").cast("bigint").alias("size_bytes"),
            status.alias("status"),
            record_count.cast("bigint"),
            *extra_cols,
        )
    )


def scan_bronze(spark: SparkSession, landing: str, entity: Entity) -> DataFrame:
    """Read all of an entity's landed records, typed but not cleaned, with lineage columns."""
    files = Landing(spark, landing).json_files(entity)
    lineage_cols = "path", "season", "round_number", "ingested_at"
    return typed_records(files, entity).select(*lineage_cols, *entity.columns)


def bronze_laps_scan(spark: SparkSession, landing: str) -> DataFrame:
    """Read all landed laps with lineage columns, including duplicate and invalid records."""
    return scan_bronze(spark, landing, LAPS)


def bronze_schema_drift(spark: SparkSession, landing: str) -> DataFrame:
    """Report each entity's top-level fields and JSON types, with counts and first/last seen times.

    `declared` is false for fields that silver ignores, which is how new fields are detected.
    """
    files = Landing(spark, landing).files().filter(is_loadable())
    counts_per_file = (
        explode_records(files, infer_field_types("content"))
        .select("path", inline("record"))
        .groupBy("path", "field", "json_type")
        .count()
    )
    declared_fields = [
        f"{entity.name}/{name}" for entity in ENTITIES for name in entity.columns
    ]
    return (
        add_path_metadata(counts_per_file)
        .groupBy("entity", "field", "json_type")
        .agg(
            F.sum("count").alias("records"),
            count("*").alias("files"),
            F.min("ingested_at").alias("first_seen"),
            F.max("ingested_at").alias("last_seen"),
        )
        .withColumn("declared", concat_ws("/", "entity", "field").isin(declared_fields))
    )


def bronze_type_failures(
    spark: SparkSession, landing: str, into: Target = None
) -> DataFrame:
    """Publish landed values that fail to cast to their declared type, with file and record index.

    Silver converts these values to null; this table preserves the raw values.
    """
    declared_fields = [
        (entity.name, name, dtype)
        for entity in ENTITIES
        for name, dtype in entity.parsed_columns.items()
    ]
    _, fields, dtypes = (
        sorted(set(values)) for values in zip(*declared_fields, strict=True)
    )
    expected_types = create_local_dataframe(
        spark, declared_fields, "entity string, field string, expected_type string"
    )
    cast_failure_checks = (
        when(
            col("expected_type") == dtype,
            try_cast_string(col("raw_value"), dtype).isNull(),
        )
        for dtype in dtypes
    )
    files = add_path_metadata(Landing(spark, landing).files().filter(is_loadable()))
    failures = (
        parse_text_records(files, fields)
        .select("path", "record_index", "entity", "record.*")
        .unpivot(["path", "record_index", "entity"], fields, "field", "raw_value")
        .filter("raw_value IS NOT NULL")
        .join(expected_types, ["entity", "field"])
        .filter(coalesce(*cast_failure_checks))
        .select("path", "record_index", "field", "entity", "expected_type", "raw_value")
    )
    return Database.of(spark, into, "quarantine").publish_and_read(
        TYPE_FAILURES_NAME, failures
    )


def bronze_parquet_layout(
    spark: SparkSession, landing: str, target: str | None = None
) -> DataFrame:
    """Convert all landed files to Parquet and return summary statistics per output folder."""
    target = target or new_scratch_path(spark, "bronze")
    nonstandard_paths = convert_to_parquet(spark, landing, target)
    source_counts = _count_records_by_source_file(spark, target).filter(
        _has_standard_folder()
    )
    source_counts = source_counts.unionByName(
        nonstandard_paths.withColumn("count", lit(1))
    )
    return (
        add_path_metadata(
            source_counts.groupBy("path").agg(F.sum("count").alias("count"))
        )
        .groupBy(_target_folder().alias("folder"), "entity")
        .agg(
            count("*").alias("source_files"),
            F.sum("count").alias("records"),
            F.min("ingested_at").alias("first_ingested_at"),
            F.max("ingested_at").alias("last_ingested_at"),
        )
    )


def _count_records_by_source_file(spark: SparkSession, target: str) -> DataFrame:
    """Return partial record counts (`count`) by source `path` for the data under `target`."""
    if tree := FileTree.if_reachable(spark, target):
        is_known_entity = paths.extract_entity("path").isin(
            [entity.name for entity in ENTITIES]
        )
        files = tree.snapshot().filter(is_known_entity & is_data_file())
        return value_counts(tree, files, "source_path").toDF("path", "count")
    entity_dfs = map_concurrently(spark, open_parquet_bronze(spark, target), ENTITIES)
    return union_all(
        df.selectExpr("source_path AS path", "1 AS count") for df in entity_dfs
    )


def convert_to_parquet(
    spark: SparkSession, landing: str, target: str, season: int | None = None
) -> DataFrame:
    """Convert the landed JSON for one season, or all seasons, to Parquet under `target`.

    Output folders mirror the source folders with `year=` replaced by `season=`, typically
    `ENTITY/season=Y[/round=RR]`. All records are kept, typed, with source path and ingest time. Raw
    values that fail to cast are preserved in the `unfit_values` map. Reruns overwrite the folders.

    Returns the source `path` of each record written to a nonstandard folder, because a scan of
    `target` skips folders whose names begin with '.' or '_'.
    """
    landing_area = Landing(spark, landing)

    def convert(entity: Entity) -> DataFrame:
        return _convert_entity_files(
            landing_area.json_files(entity, season), entity, target
        )

    return union_all(map_concurrently(spark, convert, ENTITIES))


def pack_landing(spark: SparkSession, landing: str, target: str) -> None:
    """Compact all landed files, unmodified, into one table, making `target` a packed landing area.

    Downstream jobs then list a few large files instead of millions of small ones. Rows are sorted
    by path so that a read of one entity and season can skip the rest.
    """
    files = Landing(spark, landing).files()
    files.sortWithinPartitions("path").write.parquet(f"{target}/{PACKED_TABLE}")


def _target_folder() -> Column:
    return replace(paths.extract_parent_folder("path"), lit("year="), lit("season="))


def _has_standard_folder() -> Column:
    return _target_folder().rlike(_STANDARD_FOLDER_PATTERN)


def _convert_entity_files(files: DataFrame, entity: Entity, target: str) -> DataFrame:
    """Write the standard folders in bulk, then each nonstandard folder separately.

    Records in standard folders are written by the task that parsed them, which avoids a shuffle.
    """
    standard = files.filter(_has_standard_folder())
    nonstandard = files.filter(~_has_standard_folder())
    if tree := FileTree.if_reachable(files.sparkSession, target):
        stale_partitions = _find_stale_partitions(
            tree, entity, _write_file_by_file(standard, entity, tree)
        )
        if not stale_partitions.isEmpty():
            files_to_rewrite = standard.join(
                stale_partitions, _target_folder() == col("folder"), "left_semi"
            )
            _overwrite_partitions(files_to_rewrite, entity, target)
    else:
        _overwrite_partitions(standard, entity, target)
    if not nonstandard.count():
        return create_local_dataframe(files.sparkSession, [], "path string")

    nonstandard_records = _build_parquet_records(
        nonstandard, entity, _target_folder().alias("folder")
    )
    nonstandard_records = staged(nonstandard_records.orderBy("folder"))
    for (folder,) in (
        nonstandard_records.select("folder")
        .distinct()
        .orderBy("folder")
        .toLocalIterator()
    ):
        records = nonstandard_records.filter(col("folder") == folder).drop("folder")
        records.write.options(**NO_CHECKSUM_OPTIONS).mode("overwrite").parquet(
            f"{target}/{folder}"
        )
    return nonstandard_records.select(col("source_path").alias("path"))


def _write_file_by_file(files: DataFrame, entity: Entity, tree: FileTree) -> DataFrame:
    """Write one deterministically named Parquet file per landed file and return each `path`."""
    output_path = concat(
        _target_folder(), lit("/part-"), sha2("path", 256), lit(".parquet")
    )
    records = _build_parquet_records(
        files.withColumn("target", output_path), entity, "target"
    )
    return write_files(tree, records.withColumnRenamed("target", "path"))


def _find_stale_partitions(
    tree: FileTree, entity: Entity, written_files: DataFrame
) -> DataFrame:
    """Return each written `folder` that also holds stale data files, or is nested in such a one."""
    folder = paths.extract_parent_folder("path").alias("folder")
    stale_df = tree.listed(entity.name).filter(is_data_file())
    stale_df = stale_df.join(written_files.hint("merge"), "path", "left_anti").select(
        folder
    )
    written_folders = written_files.select(folder)
    mixed_folders = stale_df.join(
        written_folders.hint("merge"), "folder", "left_semi"
    ).toDF("outer")
    prefix = explode(
        array(*(substring_index("folder", "/", depth) for depth in (1, 2, 3)))
    )
    affected_folders = written_folders.withColumn("outer", prefix).join(
        mixed_folders.hint("merge"), "outer", "left_semi"
    )
    return staged(affected_folders.select("folder"))


def _overwrite_partitions(files: DataFrame, entity: Entity, target: str) -> None:
    """Overwrite standard partitions, shallowest first, as overwriting one deletes its subfolders."""
    folder_path = concat(_target_folder(), lit("/"))
    partition_cols = {
        name: paths.extract_partition_value(folder_path, name)
        for name in ("season", "round")
    }
    layout_expr = concat_ws(
        " ", *(when(isnotnull(name), name) for name in partition_cols)
    )
    files_with_layout = files.withColumns(partition_cols).withColumn(
        "depth", layout_expr
    )
    layouts = {
        layout for (layout,) in files_with_layout.select("depth").distinct().collect()
    }
    for layout in sorted(layouts, key=len):
        records = _build_parquet_records(
            files_with_layout.filter(col("depth") == layout), entity, *layout.split()
        )
        writer = records.write.partitionBy(*layout.split()).mode("overwrite")
        writer = writer.options(partitionOverwriteMode="dynamic", **NO_CHECKSUM_OPTIONS)
        writer.parquet(f"{target}/{entity.name}")


def _build_parquet_records(
    files: DataFrame, entity: Entity, *extra_cols: Column | str
) -> DataFrame:
    fields = list(entity.parsed_columns)
    raw_values = array(*(when(isnull(name), col("record")[name]) for name in fields))
    raw_by_field = map_from_arrays(lit(fields), raw_values)
    cast_failures = map_filter(raw_by_field, lambda _, value: value.isNotNull()).alias(
        "unfit_values"
    )
    lineage_cols = "ingested_at", col("path").alias("source_path")
    return typed_records(files, entity).select(
        *entity.columns, cast_failures, *lineage_cols, *extra_cols
    )
