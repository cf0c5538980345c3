"""Hard negative mining for contrastive training: differently labelled rows that score near a positive.

Negatives that score as high as the positive are often mislabelled, and those far below it provide
no training signal. Each positive therefore defines a score window, from which the top k are taken.

Each task builds an inverted multi-index over its partition of the candidates and queries it with a
block of anchors. The search runs twice: for the positives, then for all of an anchor's windows at
once. Candidates are partitioned by id, so a frequent label or a duplicate vector causes no skew.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tempoboard.llm.multi_index import MultiIndex
from tempoboard.llm.vectors import (
    HIGHEST_SCORE,
    LOWEST_SCORE,
    TaskLimits,
    to_matrix,
    search_in_blocks,
    get_vector_width,
)
from tempoboard.operators.ordering import top_n_per_group
from tempoboard.storage.scratch import leaves_only_result, materialize


@dataclass(frozen=True)
class MiningConfig:
    """Configuration for hard negative mining.

    Attributes:
        positives: Number of top-scoring same-label rows to use as positives for each anchor.
        negatives: Number of negatives to mine for each positive.
        from_percent, to_percent: Inclusive window bounds, as percentages of the positive's score.
        task, cell_rows: Tuning parameters that affect speed and memory, but never the result.
    """

    positives: int = 5
    negatives: int = 10
    from_percent: int = 30
    to_percent: int = 90
    task: TaskLimits = TaskLimits()
    cell_rows: int = 64

    def __post_init__(self):
        if not 0 <= self.from_percent <= self.to_percent <= 100:
            raise ValueError("The window must lie within 0 to 100 percent")
        if min(self.positives, self.negatives) < 1:
            raise ValueError("At least one positive and one negative must be asked for")


@leaves_only_result
def mine_hard_negatives(
    anchors: DataFrame, vectors: DataFrame, mining: MiningConfig = MiningConfig()
) -> DataFrame:
    """Return the hard negatives for each anchor-positive pair, using exact inner product search.

    Both inputs need a ``vec_id``, a ``label`` and an integer ``embedding``; other columns are
    ignored. Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score``
    and ``negative_score``. Ties are broken by lowest id, and fewer rows are returned if too few
    qualify. An anchor with no other row of its label produces no output, nor does an empty input.

    Rows with a null id, label, vector or vector element are dropped. Shorter vectors are treated
    as zero-padded, and a very long vector costs only its own size. Inner products that overflow
    are clamped to the range of a long. Anchors are deduplicated by id, keeping the greatest label
    and vector; candidates are not deduplicated.
    """
    vectors = materialize(_select_valid_embeddings(vectors))
    deduped_anchors = (
        _select_valid_embeddings(anchors)
        .groupBy("id")
        .agg(F.max(F.struct("label", "vector")).alias("row"))
    )
    anchors = materialize(deduped_anchors.select("id", "row.*"))

    def search_windows(windows: DataFrame, k: int, same_label: bool) -> DataFrame:
        window_list = F.collect_list(F.struct("window", "low", "high")).alias("windows")
        queries = materialize(
            anchors.join(windows.groupBy("id").agg(window_list), "id")
        )
        matches = search_in_blocks(
            queries,
            vectors,
            lambda anchor_block, partition: _search_partition(
                anchor_block, partition, k, same_label, mining.cell_rows
            ),
            "id long, window long, match long, score long",
            mining.task,
        )
        return top_n_per_group(matches, ["id", "window"], [F.desc("score"), "match"], k)

    unbounded_window = {
        "window": F.lit(0),
        "low": F.lit(LOWEST_SCORE),
        "high": F.lit(HIGHEST_SCORE),
    }
    positives = materialize(
        search_windows(
            anchors.withColumns(unbounded_window), mining.positives, same_label=True
        ).selectExpr(
            "id",
            "position - 1 AS window",
            "match AS positive_id",
            "score AS positive_score",
        )
    )
    one_percent = F.col("positive_score").cast("decimal(19,0)") / 100
    bounds = {
        "low": F.ceil(one_percent * mining.from_percent).cast("long"),
        "high": F.floor(one_percent * mining.to_percent).cast("long"),
    }
    windows = positives.withColumns(bounds).where("low <= high")
    negatives = search_windows(windows, mining.negatives, same_label=False)
    return negatives.join(positives, ["id", "window"]).selectExpr(
        "id AS anchor_id",
        "positive_id",
        "position AS rank",
        "match AS negative_id",
        "positive_score",
        "score AS negative_score",
    )


def _select_valid_embeddings(df: DataFrame) -> DataFrame:
    return (
        df.select(
            F.col("vec_id").cast("long").alias("id"),
            F.col("label").cast("string").alias("label"),
            F.col("embedding").cast("array<long>").alias("vector"),
            F.lit(0).alias("band"),
        )
        .dropna()
        .where(F.forall("vector", F.isnotnull))
    )


def _search_partition(
    anchor_block: pa.Table,
    partition: pa.Table,
    k: int,
    same_label: bool,
    cell_rows: int,
) -> pa.Table:
    """Return the partition's top k candidates for each anchor and score window."""
    anchor_ids = anchor_block["id"].to_numpy()
    candidate_ids = partition["id"].to_numpy()
    width = get_vector_width(anchor_block, partition)
    anchor_labels, candidate_labels = (
        pc.index_in(table["label"], pc.unique(partition["label"]))
        .fill_null(-1)
        .to_numpy()
        for table in (anchor_block, partition)
    )

    def is_eligible(anchor_idx: np.ndarray, candidate_idx: np.ndarray) -> np.ndarray:
        labels_match = anchor_labels[anchor_idx] == candidate_labels[candidate_idx]
        return (
            labels_match & (anchor_ids[anchor_idx] != candidate_ids[candidate_idx])
            if same_label
            else ~labels_match
        )

    windows = anchor_block["windows"].combine_chunks()
    window_ids, *bounds = (field.to_numpy() for field in windows.flatten().flatten())
    # Pad with empty windows (low > high) so that all anchors have the same number of windows.
    lows = np.full((len(anchor_block), window_ids.max(initial=0) + 1), HIGHEST_SCORE)
    highs = np.full(lows.shape, LOWEST_SCORE)
    indices = pc.list_parent_indices(windows).to_numpy(), window_ids
    lows[indices], highs[indices] = bounds

    index = MultiIndex(candidate_ids, to_matrix(partition, width), cell_rows)
    flat_idx, matches, scores = index.search(
        to_matrix(anchor_block, width), lows, highs, k, is_eligible
    ).found()
    anchor_idx, window_idx = np.divmod(flat_idx, lows.shape[1])
    return pa.table(
        {
            "id": anchor_ids[anchor_idx],
            "window": window_idx,
            "match": matches,
            "score": scores,
        }
    )
