"""Customer identity groups: ids linked through shared orders or e-mails.

Ids are normalised (spaces trimmed, one leading ``C-`` removed); e-mails are
trimmed and lower-cased. Two ids are linked when they appear on rows with the
same order id or the same normalised e-mail; groups are the connected sets.

Connected components are found by min-label propagation on the bipartite
graph of ids and connectors (orders, e-mails), with pointer jumping. Edges are
de-duplicated first, so a connector seen on millions of rows contributes one
edge per id. Each round is two keyed aggregations and three joins; the label
table is checkpointed every round to the session's checkpoint folder, so
lineage stays short and a lost executor only recomputes one round. Rounds stop
when no label changes; their number grows with the logarithm of the graph's
diameter, not with its size. A label shared by a huge component is a hot join
key; adaptive execution splits it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordercraft.sources.store import checkpoint_dir

MAX_ROUNDS = 100


def normalised_id(c: str = "customer_id"):
    """Customer id with surrounding spaces and one leading 'C-' removed; empty gives NULL."""
    t = F.regexp_replace(F.trim(F.col(c)), "^C-", "")
    return F.when(t != "", t)


def normalised_email(c: str = "customer_email"):
    """E-mail trimmed and lower-cased; empty gives NULL."""
    t = F.lower(F.trim(F.col(c)))
    return F.when(t != "", t)


def identity_edges(raw: DataFrame) -> DataFrame:
    """Distinct (id, connector) edges; connectors are 'o:<order>' or 'e:<email>'."""
    rows = raw.select(
        normalised_id().alias("id"),
        F.when(F.col("order_id").isNotNull(), F.concat(F.lit("o:"), F.col("order_id"))).alias("order_c"),
        F.when(normalised_email().isNotNull(), F.concat(F.lit("e:"), normalised_email())).alias("email_c"),
    ).where(F.col("id").isNotNull())
    edges = rows.select("id", F.explode(F.array("order_c", "email_c")).alias("c"))
    return edges.where(F.col("c").isNotNull()).distinct()


def connected_ids(edges: DataFrame, ids: DataFrame, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """Label every id with the smallest id of its component: (id, group_id).

    Each round spreads the smallest label across every connector, then lets
    each id jump to its label's own label (pointer jumping), so long chains
    collapse in about log(diameter) rounds instead of diameter rounds.
    """
    spark = edges.sparkSession
    checkpoint_dir(spark)
    edges = edges.checkpoint()
    labels = ids.select("id", F.col("id").alias("label")).distinct().checkpoint()
    for _ in range(max_rounds):
        per_conn = (
            edges.join(labels, "id").groupBy("c").agg(F.min("label").alias("clabel"))
        )
        proposed = (
            edges.join(per_conn, "c").groupBy("id").agg(F.min("clabel").alias("new_label"))
        )
        spread = labels.join(proposed, "id", "left").select(
            "id", F.col("label").alias("_old"),
            F.least("label", F.coalesce("new_label", "label")).alias("label"),
        )
        parent = labels.select(F.col("id").alias("label"), F.col("label").alias("grand"))
        jumped = spread.join(parent, "label", "left").select(
            "id", F.least("label", F.coalesce("grand", "label")).alias("label"), "_old",
        )
        jumped = jumped.withColumn("_changed", F.col("label") < F.col("_old")).drop("_old").checkpoint()
        changed = jumped.where("_changed").limit(1).count()
        labels = jumped.drop("_changed")
        if not changed:
            return labels.select("id", F.col("label").alias("group_id"))
    raise RuntimeError(f"identity groups did not converge in {max_rounds} rounds")


def identity_groups(raw: DataFrame, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """One row per normalised id: its group (smallest id) and group size."""
    ids = raw.select(normalised_id().alias("id")).where(F.col("id").isNotNull()).distinct()
    labels = connected_ids(identity_edges(raw), ids, max_rounds)
    sizes = labels.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "group_id").select(
        F.col("id").alias("customer_id"), "group_id", "group_size"
    )


def email_conflicts(raw: DataFrame) -> DataFrame:
    """Normalised e-mails used by more than one customer id (exact id text)."""
    src = raw.where(
        normalised_email().isNotNull() & F.col("customer_id").isNotNull() & (F.col("customer_id") != "")
    )
    agg = src.groupBy(normalised_email().alias("email")).agg(
        F.count_distinct("customer_id").alias("customers")
    )
    return agg.where(F.col("customers") > 1)
