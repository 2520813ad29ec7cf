from __future__ import annotations

from pyspark.sql.functions import spark_partition_id

from gridlake.entities import LAPS
from gridlake.quality.tables import feed_orphans
from gridlake.sources.feeds import open_feeds


def test_orphan_check_limits_laps_per_task(spark, empty_tables, configure):
    configure({"spark.sql.shuffle.partitions": 2})
    lap_count = 600_000 * spark.sparkContext.defaultParallelism
    laps_df = spark.range(lap_count).selectExpr(
        "id div 1000 AS session_key",
        "id div 50 % 20 AS driver_number",
        "int(id % 50) AS lap_number",
        "90D AS lap_duration",
    )
    empty_feeds = open_feeds(spark, empty_tables)
    orphans_df = feed_orphans(
        spark, lambda entity: laps_df if entity is LAPS else empty_feeds(entity)
    )
    orphans_pdf = (
        orphans_df.withColumn("task", spark_partition_id()).toArrow().to_pandas()
    )
    assert len(orphans_pdf) == lap_count / 50 and set(orphans_pdf.orphan_rows) == {50}
    assert orphans_pdf.groupby("task").orphan_rows.sum().max() <= 500_000
