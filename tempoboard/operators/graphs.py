"""Connected components of a graph represented as an edge list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tempoboard.operators.selections import prepare_for_skew_join
from tempoboard.storage.scratch import leaves_only_result, materialize

_ID_ORDERED_PASSES = 3


@leaves_only_result
def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a ``component`` label to each ``node`` of the ``a``-``b`` edges, at any path length.

    In each iteration, every node selects the minimum of itself and its neighbors as its parent,
    and nodes whose parents point to the same node are merged. The first iterations order by id,
    which immediately collapses stars centered on their lowest id. Each later iteration uses a new
    hash order, which shrinks any graph by a constant factor (randomized contraction; Bögeholz et
    al., ICDE 2020).
    """
    label_mappings = []
    edges = materialize(_deduplicate_edges(edges))
    while not label_mappings or not edges.isEmpty():
        hash_order = F.xxhash64(F.lit(len(label_mappings)), "neighbour")
        order_by = (
            "neighbour" if len(label_mappings) < _ID_ORDERED_PASSES else hash_order
        )
        parents = (
            edges.withColumn("node", F.explode(F.array("a", "b")))
            .withColumn("neighbour", F.explode(F.array("a", "b")))
            .groupBy("node")
            .agg(F.min_by("neighbour", order_by).alias("component"))
        )
        mapping = materialize(
            _apply_labels(parents, "component", prepare_for_skew_join(parents))
        )
        label_mappings.append(mapping)
        contracted_edges = _apply_labels(
            _apply_labels(edges, "a", mapping), "b", mapping
        )
        edges = materialize(_deduplicate_edges(contracted_edges))

    labels = label_mappings.pop()
    for previous_mapping in reversed(label_mappings):
        labels = _apply_labels(previous_mapping, "component", labels)
    return labels


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    endpoints = [F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")]
    return edges.where(F.col("a") != F.col("b")).select(endpoints).distinct()


def _apply_labels(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    lookup = labels.select(
        F.col("node").alias(column), F.col("component").alias("new_label")
    )
    joined = df.join(lookup, column, "left")
    return joined.withColumn(column, F.coalesce("new_label", column)).select(df.columns)
