"""Connected components of records linked through shared keys.

Records and keys form a bipartite graph (record -> each of its keys), so a
key shared by a million records costs a million edges, never a million
squared pairs.  Keys held by a single record are dropped first.  Each round
also jumps labels (an id takes its label's label), so even a long chain of
linked records settles in a number of rounds logarithmic in its length.  Labels (the smallest record id reachable) propagate
record -> key -> record with ``groupBy(...).min`` until nothing changes;
each round is checkpointed to the shared checkpoint folder to cut lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.operators.merge import materialize

# Rounds after which propagation is deemed not to converge (a safeguard, not a cap
# on results: exceeding it raises instead of returning partial groups).
MAX_ROUNDS = 10_000


def connected_components(spark: SparkSession, edges: DataFrame, ids: DataFrame) -> DataFrame:
    """``id, group_id`` for every id; ``edges(id, key)`` link ids sharing a key.

    Ids without any key form groups of their own.
    """
    edges = edges.select("id", "key").where(F.col("key").isNotNull()).distinct()
    # A key held by one id links nothing: keep only shared keys, so propagation
    # runs over the linked records alone (usually a small part of all ids).
    # The one-row-per-key sides are materialised before each join: only then can
    # adaptive execution split a key with very many ids over several tasks.
    shared = materialize(spark, edges.groupBy("key").agg(F.count("*").alias("_n")).where(F.col("_n") > 1))
    edges = materialize(spark, edges.join(shared.select("key"), "key", "left_semi"))

    def propagate(labels: DataFrame | None) -> DataFrame:
        """One round: each key takes the smallest label of its ids, each id the
        smallest label of its keys (the first round starts from the ids themselves)."""
        source = edges.withColumn("label", F.col("id")) if labels is None else edges.join(labels, "id")
        key_label = materialize(spark, source.groupBy("key").agg(F.min("label").alias("klabel")))
        return edges.join(key_label, "key").groupBy("id").agg(F.min("klabel").alias("label"))

    def jump(stepped: DataFrame) -> DataFrame:
        """Pointer jumping: each id also takes its label's label (same group, never larger),
        so chains of labels halve every round and long paths settle in log-many rounds."""
        hop = stepped.select(F.col("id").alias("_via"), F.col("label").alias("_hop"))
        return stepped.join(hop, stepped["label"] == hop["_via"], "left").select(
            "id", F.least("label", F.coalesce("_hop", "label")).alias("label"), "_old"
        )

    labels = materialize(spark, propagate(None))
    for _ in range(MAX_ROUNDS):
        proposed = propagate(labels).withColumnRenamed("label", "plabel")
        stepped = labels.join(proposed, "id").select(
            "id", F.least("label", "plabel").alias("label"), F.col("label").alias("_old")
        )
        nxt = materialize(
            spark, jump(stepped).select("id", "label", (F.col("label") < F.col("_old")).alias("_moved"))
        )
        if nxt.where(F.col("_moved")).limit(1).count() == 0:
            grouped = nxt.select("id", F.col("label").alias("group_id"))
            return ids.select("id").join(grouped, "id", "left").select(
                "id", F.coalesce("group_id", "id").alias("group_id")
            )
        labels = nxt.drop("_moved")
    raise RuntimeError("label propagation did not converge")
