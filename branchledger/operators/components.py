"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from branchledger.operators.joins import lookup_join
from branchledger.sources.workspace import materialize, staging


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each `node` of the undirected edges `(a, b)` and its `component`'s representative.

    Each iteration merges every node into the lowest-hash node among itself and its neighbours. This
    removes a constant fraction of the nodes, so iterations get cheaper and even a path graph needs
    only O(log n) of them. Neighbours are aggregated rather than collected into lists, so
    high-degree nodes are safe. The first iteration compares node values instead of hashes, so a hub
    with a low value absorbs all its neighbours at once. Isolated nodes are omitted.
    """
    with staging(edges_df.sparkSession) as stage:
        merge_dfs: list[DataFrame] = []
        edges_df = stage(_normalize_edges(edges_df))
        while not edges_df.isEmpty():
            merge_dfs.append(
                materialize(_choose_merge_targets(edges_df, seed=len(merge_dfs)))
            )
            edges_df = stage(_normalize_edges(_contract_edges(edges_df, merge_dfs[-1])))

        labels_df = edges_df.selectExpr("a AS node", "b AS component")
        for merge_df in reversed(merge_dfs):
            target_labels_df = labels_df.withColumnRenamed("node", "target")
            labels_df = lookup_join(merge_df, target_labels_df, ["target"]).selectExpr(
                "node", "coalesce(component, target) AS component"
            )
        return materialize(labels_df)


def _normalize_edges(edges_df: DataFrame) -> DataFrame:
    return (
        edges_df.where("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _choose_merge_targets(edges_df: DataFrame, seed: int) -> DataFrame:
    """Return the `target` that each `node` merges into, breaking hash ties by node value."""
    ranks = {
        endpoint: f"xxhash64({seed}, {endpoint})" if seed else "0" for endpoint in "ab"
    }
    ranked_endpoints = [
        f"named_struct('rank', {rank}, 'node', {endpoint})"
        for endpoint, rank in ranks.items()
    ]
    candidates_df = edges_df.selectExpr(
        "explode(array(a, b)) AS node", f"least({', '.join(ranked_endpoints)}) AS best"
    )
    return candidates_df.groupBy("node").agg(F.min("best")["node"].alias("target"))


def _contract_edges(edges_df: DataFrame, merge_df: DataFrame) -> DataFrame:
    for endpoint in "ab":
        joined_df = lookup_join(
            edges_df, merge_df.withColumnRenamed("node", endpoint), [endpoint], "inner"
        )
        edges_df = joined_df.drop(endpoint).withColumnRenamed("target", endpoint)
    return edges_df
