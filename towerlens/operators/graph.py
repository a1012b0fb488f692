"""Cluster chains: following site -> cluster-name pointers to the cluster's primary site.

Pointer jumping: every round each unresolved site replaces its pointer by its pointer's
pointer and adds up the hops, so a chain of length L resolves in about log2(L) rounds,
each one equi-join of the unresolved sites on the pointer. A round in which no site resolves means the rest
never reaches a root (a cycle without one), and those sites get null. Each round's
state is checkpointed to the shared checkpoint folder, which keeps the plan short and
lets a lost executor recompute one round only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from towerlens.operators.dedup import first_per_key
from towerlens.sources.tables import ORDER_COL

# States of a site while its chain is followed.
_PENDING, _ROOT, _DEAD = 0, 1, 2


def site_pointers(sites: DataFrame) -> DataFrame:
    """site_no -> site_cluster_name of the site's first row in storage order."""
    slim = sites.select("site_no", "site_cluster_name", *([ORDER_COL] if ORDER_COL in sites.columns else []))
    order = [F.col(ORDER_COL)] if ORDER_COL in sites.columns else [F.lit(0)]
    return first_per_key(slim, ["site_no"], order).drop(ORDER_COL)


def cluster_roots(sites: DataFrame) -> DataFrame:
    """One row per distinct site_no: cluster_root (first root reached) and hops, or nulls when
    the chain meets a null pointer, an unknown site or a rootless cycle."""
    spark = sites.sparkSession
    ptr = site_pointers(sites)
    nodes = ptr.select(F.col("site_no").alias("_node"))
    # Initial state: roots point to themselves; a null or unknown pointer is dead.
    state = (
        ptr.join(nodes, ptr["site_cluster_name"] == nodes["_node"], "left")
        .select(
            "site_no",
            F.col("site_cluster_name").alias("target"),
            F.when(F.col("site_cluster_name") == F.col("site_no"), F.lit(0)).otherwise(F.lit(1)).cast("bigint").alias("hops"),
            F.when(F.col("site_cluster_name") == F.col("site_no"), F.lit(_ROOT))
            .when(F.col("_node").isNull(), F.lit(_DEAD))
            .otherwise(F.lit(_PENDING))
            .alias("state"),
        )
        .checkpoint()
    )
    is_pending = F.col("state") == _PENDING
    pending = state.where(is_pending).count()
    while pending:
        # A pending site points to a known one, so the inner join keeps them all.
        look = state.select(F.col("site_no").alias("_site"), F.col("target").alias("_target"), F.col("hops").alias("_hops"), F.col("state").alias("_state"))
        stepped = (
            state.where(is_pending)
            .join(look, F.col("target") == F.col("_site"))
            .select("site_no", F.col("_target").alias("target"), (F.col("hops") + F.col("_hops")).alias("hops"), F.col("_state").alias("state"))
        )
        state = state.where(~is_pending).union(stepped).checkpoint()
        still = state.where(is_pending).count()
        if still == pending:
            break
        pending = still
    resolved = F.col("state") == _ROOT
    return state.select(
        "site_no",
        F.when(resolved, F.col("target")).alias("cluster_root"),
        F.when(resolved, F.col("hops")).cast("bigint").alias("hops"),
    )
