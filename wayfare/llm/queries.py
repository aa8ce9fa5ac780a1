"""The text operators applied to whole tables of a source folder.

Every function takes ``(spark, source_dir)``.  Where texts or spans are large, the result has
digests of them; the operators themselves return the real ones.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.llm import (
    collocations,
    credentials,
    decontamination,
    extraction,
    near_duplicates,
    neighbours,
    packing,
    repeats,
    sharding,
    similarity_join,
    toxicity,
    warc,
)


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def shard_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Eight shards of nearly equal bytes; equal texts share a shard."""
    shards = sharding.shard_documents(spark, _table(spark, source_dir, "documents"), 8)
    return shards.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def find_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: secrets of each kind that counts alone, and all spans, linked parts included."""
    found = credentials.find_secrets(_table(spark, source_dir, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listing(spans: Column | str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.filter("spans", lambda s: s["kind"].isin(*credentials.BASE_KINDS))
    return found.select(
        "doc_id", *[count(k) for k in credentials.BASE_KINDS], F.sha2(listing(base), 256).alias("base_sha256"), listing("spans").alias("spans")
    )


def pack_documents(spark: SparkSession, source_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """All documents as training sequences of 2048 tokens; the tokenizer defaults to the one in ``TOKENIZER_DIR``."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack_documents(spark, _table(spark, source_dir, "documents"), tokenizer_file)


def score_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels; ``held_out`` marks the rest."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs, labels = _table(spark, source_dir, "documents"), _table(spark, source_dir, "labels")
    model = toxicity.train(docs, labels.where(~held_out))
    scores = toxicity.score_documents(docs, model)
    return scores.select("doc_id", held_out.alias("held_out"), "score", F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted"))


def extract_main_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = _table(spark, source_dir, "pages")
    weights = extraction.learn_weights(pages)
    texts = pages.select("page_id", "url", extraction.extract_text(F.col("html"), weights).alias("text"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding."""
    vectors = _table(spark, source_dir, "embeddings")
    return neighbours.nearest(spark, vectors, vectors.where("vec_id % 100 = 0"), 10)


def archive_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all pages to WARC archives and list the records as read back from them."""
    return warc.read_archives(spark, warc.write_archives(spark, _table(spark, source_dir, "pages")))


def link_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents linked by a similarity of 0.85 or more on three-word shingles; one of each group is kept."""
    found = near_duplicates.near_duplicates(spark, _table(spark, source_dir, "documents"), words=3, threshold=0.85)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def find_benchmark_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Benchmark items that documents contain, exactly or with a few edits."""
    return decontamination.contaminated_passages(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))


def remove_repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words of every document that stay once repeated passages of 20 words or more are removed."""
    kept = repeats.without_repeats(spark, _table(spark, source_dir, "documents"), 20)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def join_similar_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents linked by a similarity of 0.8 or more on five-word shingles."""
    return similarity_join.similar_documents(spark, _table(spark, source_dir, "documents"))


def find_collocations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words occur together most."""
    return collocations.collocations(spark, _table(spark, source_dir, "documents"))
