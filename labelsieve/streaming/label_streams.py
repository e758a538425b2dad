"""Structured Streaming jobs that clean label rows and CSV files as they land.

Each job is a restartable streaming query: progress (which files were read,
and any aggregation state) lives in its checkpoint folder, and every sink is
either Spark's exactly-once file sink or a batch-idempotent overwrite, so
stopping and restarting from the checkpoint neither loses nor repeats rows.
Use ``available_now=True`` to drain what has landed and stop, or a
processing-time trigger to run continuously.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from labelsieve.functions.csvtext import CSV_READ_OPTIONS, first_position, header_names, value_at
from labelsieve.functions.text import kept_by_blank, kept_by_null
from labelsieve.operators import stats
from labelsieve.sources.tables import LABEL_COLUMNS
from labelsieve.workspace import path_exists

# The CSV ingest's state holds names and headers only. Each micro-batch opens every
# partition of it, and each of those tasks reports on all partitions to Spark's driver.
NAME_STATE_PARTITIONS = 16


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def landing_parquet_stream(
    spark: SparkSession, landing: str, schema, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Parquet files landing under ``landing`` (a folder or a glob), oldest first."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def start_blank_key_cleaning(
    spark: SparkSession,
    landing: str,
    schema,
    sink: str,
    checkpoint: str,
    key: str = "ImageID",
    available_now: bool = True,
    interval: str = "1 minute",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append the landing label rows with a non-blank key to a Parquet sink.

    The file sink commits each micro-batch exactly once, and the checkpoint
    records which landing files were read, so a restart resumes without loss
    or duplicates; repeated input rows stay repeated.
    """
    rows = landing_parquet_stream(spark, landing, schema, max_files_per_trigger)
    writer = (
        rows.where(kept_by_blank(key))
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
    )
    return _trigger(writer, available_now, interval).start(sink)


def start_file_filter_stats(
    spark: SparkSession,
    landing: str,
    schema,
    sink: str,
    checkpoint: str,
    key: str = "ImageID",
    available_now: bool = True,
    interval: str = "1 minute",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep per-file counts of rows read, kept and dropped as rows land.

    The counts are streaming aggregation state (one row per file) kept in the
    checkpoint. Each micro-batch writes only the files whose counts changed,
    into its own ``batch_id=<n>`` folder of the sink; a batch re-run after a
    restart replaces just its own folder with the same rows. Read the current
    counts with ``read_file_filter_stats``.
    """
    rows = landing_parquet_stream(spark, landing, schema, max_files_per_trigger)
    counts = stats.filter_stats_by(rows, ["file_id"], kept_by_blank(key))

    def write_changes(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(sink)
        )

    writer = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_changes)
    )
    return _trigger(writer, available_now, interval).start()


def read_file_filter_stats(spark: SparkSession, sink: str) -> DataFrame:
    """The current per-file counts of ``start_file_filter_stats``: for each
    file, its row from the latest batch that changed it (a partial aggregate,
    so a file updated in many batches is never gathered in one task). Before
    the first batch lands the table is empty."""
    if not path_exists(spark, sink):
        return spark.createDataFrame(
            [], "file_id bigint, initial_count bigint, transformed_count bigint, filtered_count bigint"
        )
    latest = (
        spark.read.parquet(sink)
        .groupBy("file_id")
        .agg(F.max(F.struct("batch_id", "initial_count", "transformed_count", "filtered_count")).alias("m"))
    )
    return latest.select(
        "file_id",
        F.col("m.initial_count").alias("initial_count"),
        F.col("m.transformed_count").alias("transformed_count"),
        F.col("m.filtered_count").alias("filtered_count"),
    )


def start_csv_file_ingest(
    spark: SparkSession,
    landing: str,
    manifest: DataFrame,
    sink: str,
    checkpoint: str,
    key: str = "ImageID",
    available_now: bool = True,
    interval: str = "1 minute",
    max_files_per_trigger: int = 1000,
) -> StreamingQuery:
    """Ingest CSV files as they arrive in ``landing``: columns taken by header
    name, rows with a NULL key dropped, the rest appended to Parquet with their
    file id. Each file is processed exactly once across restarts.

    ``manifest`` is a stream too, of one row per delivered file (file_name,
    file_id, header). File and manifest row may come in either order: the one
    that comes first waits in the query's state, which holds names and headers,
    never records. A file whose manifest row is logged again is not read again. Each micro-batch writes its own ``batch_id=<n>`` folder, so
    a batch that runs again replaces only itself. The state has few partitions,
    whatever the session's shuffles use; a checkpoint keeps the number it began with.
    """
    arrived = (
        spark.readStream.format("binaryFile")
        .schema("path string, modificationTime timestamp, length bigint, content binary")
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .load(landing)
        .select("path", F.element_at(F.split("path", "/"), -1).alias("file_name"))
    )
    ready = arrived.join(manifest.select("file_name", "file_id", "header").dropDuplicates(["file_name"]), "file_name")

    def ingest(batch: DataFrame, batch_id: int) -> None:
        positions = [first_position(header_names("header"), c).alias(f"_pos{i}") for i, c in enumerate(LABEL_COLUMNS)]
        # At most max_files_per_trigger files, unless many waited for their manifest rows.
        ready_files = batch.select("path", "file_name", "file_id", *positions)
        files = ready_files.collect()
        if not files:
            return
        width = max(1, *(f[f"_pos{i}"] for f in files for i in range(len(LABEL_COLUMNS))))
        raw = (
            spark.read.schema(", ".join(f"c{i} STRING" for i in range(width)))
            .options(**CSV_READ_OPTIONS)
            .option("header", "true")
            .option("multiLine", "true")
            .csv([f["path"] for f in files])
            .withColumn("file_name", F.col("_metadata.file_name"))
        )
        picked = spark.createDataFrame(files, ready_files.schema).drop("path")
        values = F.array(*[F.col(f"c{i}") for i in range(width)])
        rows = raw.join(F.broadcast(picked), "file_name").select(
            "file_id",
            *[value_at(values, F.col(f"_pos{i}")).alias(c) for i, c in enumerate(LABEL_COLUMNS)],
            F.lit(batch_id).cast("bigint").alias("batch_id"),
        )
        (
            rows.where(kept_by_null(key))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(sink)
        )

    writer = ready.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(ingest)
    # A query copies the session's settings when it starts; the reads and writes of ``ingest`` keep the session's own.
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", min(int(partitions), NAME_STATE_PARTITIONS))
    try:
        return _trigger(writer, available_now, interval).start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
