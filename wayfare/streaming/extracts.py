"""Streaming ingest and monitors of arrival extract files.

Each job reads extract files as a file stream with the declared raw schema
and a checkpoint, so a restart resumes where it stopped and files already
read are not read again.  A micro-batch writes its changes to new folders
and makes all of them current with one switch: after a stop at any point
the replayed batch finds the tables as they were before it, or complete.

A stream reads a file once, so it would miss a file replaced under its old
name.  Each run therefore compares the files with those of earlier runs; if
one has changed, the stream starts again from all files.

No event-time watermark is used on purpose: extract files deliver records
months after they arrived, and those must still count.  State stays small
anyway: the merges keep it in partitioned tables, and the rejection monitor
keys its streaming aggregation by extract file and reason.
"""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wayfare.functions import sas_date
from wayfare.operators.current import DELIVERY_ORDER
from wayfare.operators.merge import Merged, materialize, merge_latest
from wayfare.operators.versions import Manifest, VersionedFolder, without_partitions
from wayfare.plans.loads import CodeBook, arrival_outcome_flags
from wayfare.plans.quality import rejection_reason
from wayfare.session import run_id, warehouse_dir
from wayfare.sources.raw import ARRIVAL_RECORDS, RawSources

RAW_COLUMNS = [f.name for f in ARRIVAL_RECORDS.fields]
MONTH = "arrival_month"

# Tables of a stream's folder.
CURRENT, COUNTS, REJECTIONS = "current_records", "daily_port_counts", "rejection_counts"
INPUTS, PROGRESS = "_inputs", "_progress"

CURRENT_SCHEMA = T.StructType([*ARRIVAL_RECORDS.fields, T.StructField(MONTH, T.StringType())])
COUNTS_SCHEMA = T.StructType().add("i94port", "string").add("arrival_date", "date").add(MONTH, "string").add("arrivals", "long")
REJECTIONS_SCHEMA = T.StructType().add("extract_file", "string").add("reason", "string").add("rows", "long")
INPUTS_SCHEMA = T.StructType().add("path", "string").add("version", "string")

# Version of the stream tables' layout; a new layout starts new state instead of
# resuming from state written in another layout.
STATE_LAYOUT = "v2"

# Extract files per micro-batch of the rejection monitor, whose state stays small.  A merge rewrites the months
# of its batch, so merges take all files that wait at once: a backlog then costs one write of the table, not one per batch.
FILES_PER_BATCH = 16


def landing_glob(source_dir: str) -> str:
    """The arrival records of a folder, as batch queries read them.

    It is written as a pattern because a stream takes a plain path for a folder.
    """
    return f"{source_dir.rstrip('/')}/{{arrival_records}}.parquet"


def arrival_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw arrival rows of the extract files under ``landing``, as a stream."""
    reader = spark.readStream.schema(ARRIVAL_RECORDS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def stream_folder(spark: SparkSession, name: str, landing: str, root: str | None) -> VersionedFolder:
    """Tables and progress of a stream: one state per landing folder and layout."""
    digest = hashlib.sha1(landing.encode()).hexdigest()[:10]
    return VersionedFolder(spark, root or f"{warehouse_dir(spark)}/streams/{name}-{STATE_LAYOUT}-{digest}")


def input_versions(spark: SparkSession, landing: str) -> DataFrame:
    """``path, version`` of the files under ``landing``; their contents are not read."""
    try:
        found = spark.read.format("binaryFile").load(landing)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], INPUTS_SCHEMA)  # nothing has landed yet
    return found.select("path", F.concat_ws(" ", F.unix_micros("modificationTime"), "length").alias("version"))


def progress_folder(files: VersionedFolder, inputs: DataFrame, tables: tuple[str, ...]) -> str:
    """The stream's checkpoint folder.

    It is a new one, and ``tables`` are emptied, if an input that an earlier run knew has changed.
    """
    now = files.current()
    inputs = materialize(files.spark, inputs)
    known = files.read(now.tables.get(INPUTS, {}), INPUTS_SCHEMA)
    replaced = inputs.join(known.withColumnRenamed("version", "_known"), "path").where("version != _known")
    if PROGRESS not in now.tables or not replaced.isEmpty():
        changes = dict.fromkeys(tables, {}) | {PROGRESS: {"": f"{files.root}/_progress/{run_id()}"}}
        return files.switch(changes | {INPUTS: files.write(INPUTS, inputs)}, now).tables[PROGRESS][""]
    new = inputs.join(known, "path", "left_anti")
    if not new.isEmpty():
        files.switch({INPUTS: files.write(INPUTS, known.unionByName(new))}, now)
    return now.tables[PROGRESS][""]


def _run(query_builder, checkpoint: str) -> None:
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def merge_current_records(files: VersionedFolder, before: Manifest, batch: DataFrame) -> Merged | None:
    """Write the current records with a batch of raw rows merged in."""
    month = F.coalesce(F.date_format(sas_date("arrdate"), "yyyy-MM"), F.lit("none"))
    return merge_latest(files, before, CURRENT, batch.withColumn(MONTH, month), "cicid", DELIVERY_ORDER, (MONTH,))


def read_current_records(files: VersionedFolder) -> DataFrame:
    return files.read(files.current().tables.get(CURRENT, {}), CURRENT_SCHEMA).select(*RAW_COLUMNS)


def ingest_extracts(files: VersionedFolder, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream the extract files under ``landing`` into a table of current records."""
    def merge(batch: DataFrame, epoch_id: int) -> None:
        before = files.current()
        merged = merge_current_records(files, before, batch)
        if merged:
            files.switch({CURRENT: merged.parts}, before)

    progress = progress_folder(files, input_versions(files.spark, landing), (CURRENT,))
    _run(arrival_stream(files.spark, landing, files_per_batch).writeStream.foreachBatch(merge), progress)
    return read_current_records(files)


def stream_arrival_extracts(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Current records (latest delivery per cicid) after streaming every extract file."""
    landing = landing_glob(source_dir)
    return ingest_extracts(stream_folder(spark, "current_records", landing, root), landing)


def daily_port_counts(current: DataFrame) -> DataFrame:
    return (
        current.where(F.col("i94port").isNotNull())
        .groupBy("i94port", sas_date("arrdate").alias("arrival_date"), MONTH)
        .agg(F.count("*").alias("arrivals"))
    )


def ingest_daily_port_counts(files: VersionedFolder, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream extracts, keeping current records and arrivals per port and day.

    Each batch recounts the months it rewrites from their current records, so
    each cicid counts once, at the port and day of its latest delivery.
    Records and counts become current together.
    """
    def merge(batch: DataFrame, epoch_id: int) -> None:
        before = files.current()
        merged = merge_current_records(files, before, batch)
        if merged:
            counts = without_partitions(before.tables.get(COUNTS, {}), (MONTH,), merged.partitions)
            counts |= files.write(COUNTS, daily_port_counts(merged.rows), (MONTH,))
            files.switch({CURRENT: merged.parts, COUNTS: counts}, before)

    progress = progress_folder(files, input_versions(files.spark, landing), (CURRENT, COUNTS))
    _run(arrival_stream(files.spark, landing, files_per_batch).writeStream.foreachBatch(merge), progress)
    return files.read(files.current().tables.get(COUNTS, {}), COUNTS_SCHEMA).drop(MONTH)


def stream_daily_port_arrivals(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Arrivals per port and arrival day, maintained as extract files stream in."""
    landing = landing_glob(source_dir)
    return ingest_daily_port_counts(stream_folder(spark, "daily_port_arrivals", landing, root), landing)


def rejection_counts(spark: SparkSession, stream: DataFrame, codes: CodeBook) -> DataFrame:
    """Streaming count of raw rows per extract file and rejection reason (``ok`` if loadable)."""
    flagged = arrival_outcome_flags(stream, codes)
    return flagged.groupBy("extract_file", rejection_reason(flagged).alias("reason")).agg(F.count("*").alias("rows"))


def monitor_rejections(
    files: VersionedFolder, landing: str, labels: DataFrame, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream extracts and keep rejection counts per file.

    The aggregation state lives in the checkpoint; each trigger writes the
    small result table whole, so replays are harmless.  Other code lists judge
    all rows anew, so a change of ``labels`` starts the stream again.
    """
    def publish(batch: DataFrame, epoch_id: int) -> None:
        files.switch({REJECTIONS: files.write(REJECTIONS, batch.coalesce(1))})

    content = F.sum(F.xxhash64("file_name", "content").cast("decimal(38,0)")).cast("string")
    lists = labels.agg(F.lit("code lists").alias("path"), F.coalesce(content, F.lit("none")).alias("version"))
    inputs = input_versions(files.spark, landing).unionByName(lists)
    progress = progress_folder(files, inputs, (REJECTIONS,))
    counts = rejection_counts(files.spark, arrival_stream(files.spark, landing, files_per_batch), CodeBook(labels))
    _run(counts.writeStream.outputMode("complete").foreachBatch(publish), progress)
    return files.read(files.current().tables.get(REJECTIONS, {}), REJECTIONS_SCHEMA)


def stream_rejection_monitor(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Per extract file and reason, raw rows the load would reject, updated as files arrive."""
    landing = landing_glob(source_dir)
    files = stream_folder(spark, "rejection_monitor", landing, root)
    return monitor_rejections(files, landing, RawSources(spark, source_dir).labels)
