"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``: the documents that the stage before it
kept, as read from Parquet files, and the folder of the source tables.  All stages
but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.llm.credentials import mask_secrets
from wayfare.llm.decontamination import contaminated_passages
from wayfare.llm.near_duplicates import near_duplicates
from wayfare.llm.packing import pack_documents
from wayfare.llm.tables import staged
from wayfare.llm.toxicity import train, without_toxic
from wayfare.operators.joins import bounded_broadcast, broadcast_if_small


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
BATCH_BYTES = 4 << 20


def in_small_batches(stage: Stage) -> Stage:
    """A stage whose rows pass between the JVM and Python in batches of bounded size.

    By default a batch has 10,000 rows, whatever their length, and executors keep the buffers of the largest batch for
    all later stages.  The limit is a setting of the session, so it stays in force while the result is computed.
    """

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
        return stage(spark, docs, sf_dir)

    return run_stage


KEY = "row key"  # of a stage's own tables only, so that documents may have any columns


def _keyed(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``row key, row``: each document with a key of its own, as a doc_id may be missing or shared.

    It is the row's place in the Parquet files that ``docs`` is read from, so it is the same in every scan.
    """
    files = [r[0] for r in docs.select("_metadata.file_path").distinct().collect()]
    numbers = spark.createDataFrame(list(zip(sorted(files), range(len(files)), strict=True)), "file string, number long")
    placed = docs.select(F.struct(*docs.columns).alias("row"), F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("index"))
    return placed.join(broadcast_if_small(numbers, len(files)), "file").select((F.shiftleft("number", 40) + F.col("index")).alias(KEY), "row")


def _texts(rows: DataFrame) -> DataFrame:
    """The texts of keyed rows, each as a document of its own."""
    return rows.select(F.col(KEY).alias("doc_id"), "row.text")


def _without(spark: SparkSession, rows: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents among the keyed ``rows`` whose key is not in ``rejected``."""
    return rows.join(bounded_broadcast(staged(spark, rejected.select(F.col("doc_id").alias(KEY)).distinct())), KEY, "left_anti").select("row.*")


@in_small_batches
def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a classifier trained on ``labels`` does not call toxic.

    Rows are judged one by one by their text, so repeated rows stay or go together.  NULL and empty texts stay unless
    most labelled texts are toxic.
    """
    model = train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return without_toxic(docs, model)


@in_small_batches
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group whose texts share most of their five-word shingles: the one with the smallest doc_id.

    Rows without a doc_id come last.  Texts without words are no copies of each other.
    """
    rows = _keyed(spark, docs)
    groups = near_duplicates(spark, _texts(rows)).withColumnRenamed("doc_id", KEY)
    members = staged(spark, groups.join(rows.select(KEY, F.col("row.doc_id").alias("id")), KEY).select(F.col(KEY).alias("doc_id"), "id", "component_id"))
    first = F.min(F.struct(F.isnull("id").alias("no_id"), "id", "doc_id"))["doc_id"]
    kept = staged(spark, members.groupBy("component_id").agg(first.alias("kept"), F.count("*").alias("size")).where("size > 1"))
    return _without(spark, rows, members.join(bounded_broadcast(kept), "component_id").where("doc_id != kept"))


@in_small_batches
def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The rows whose text holds no passage of ``benchmark``."""
    rows = _keyed(spark, docs)
    found = contaminated_passages(_texts(rows), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return _without(spark, rows, found)


@in_small_batches
def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mask in place of every secret.  NULL and empty texts stay as they are, and so do repeated rows."""
    hidden = docs.withColumn("text", mask_secrets(F.col("text")))
    return hidden.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


@in_small_batches
def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sequences of 2048 tokens, with the tokenizer in ``TOKENIZER_DIR``.

    A NULL text counts as empty: only its end mark is packed.  Repeated rows are packed as often as they come.
    """
    return pack_documents(spark, docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("secret scans", hide_secrets),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written as Parquet and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = staged(spark, stage(spark, docs, sf_dir))
    return docs
