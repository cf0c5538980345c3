"""Join streaming first-place claims to their plays, regardless of which arrives first.

Either side can be arbitrarily late, so plays can never be evicted from state. That is too much
state for a stream-stream join, which keeps it on the executors. Instead, plays are stored in a
narrow Parquet table partitioned by ID range, and each batch reads only the partitions its claims
reference. Only the few unmatched claims are carried over to the next batch.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempoboard.functions.plays import displayed_pp
from tempoboard.operators import feeds
from tempoboard.operators.selections import union_by_name
from tempoboard.storage.scratch import materialize
from tempoboard.storage.spec import TableSpec
from tempoboard.streaming.runner import REPLAY, IngestionMode, StreamJob
from tempoboard.workspace import Workspace

SEEN_PLAYS = TableSpec(
    "seen_plays",
    "rx int, id bigint, pp double, time bigint",
    key=("rx", "id"),
    split_by="concat(rx, '_', shiftright(id, 24))",
)
WAITING_CLAIMS = TableSpec(
    "waiting_claims", "rx int, id bigint, mode int, userid bigint, beatmap_md5 string"
)
FIRST_PLACES = TableSpec(
    "first_places",
    "mode int, beatmap_id bigint, scoreid bigint, userid bigint, pp double, score_time bigint",
    key=("mode", "beatmap_id"),
)


def update_first_places(
    site: Workspace, claims: DataFrame, plays: DataFrame
) -> Workspace:
    """Ingest new claims and plays, and append a first place for each newly matched claim."""
    # Pending claims can only match new plays, so stored plays are read only for new claims.
    partitions = site.partitions(SEEN_PLAYS, touched_by=claims)
    candidate_plays = plays.unionByName(site.read_partitions(SEEN_PLAYS, partitions))
    joined = materialize(
        site.read(WAITING_CLAIMS)
        .unionByName(claims)
        .join(
            candidate_plays.withColumn("found", F.lit(True)),
            list(SEEN_PLAYS.key),
            "left",
        )
    )
    matched = feeds.join_user_and_beatmap(
        joined.where("found"), site.users, site.beatmaps
    )
    output_columns = {
        "scoreid": F.col("id"),
        "pp": displayed_pp(),
        "score_time": F.col("time"),
    }
    return (
        site.append(SEEN_PLAYS, plays)
        .append(FIRST_PLACES, matched.withColumns(output_columns))
        .replace(WAITING_CLAIMS, joined.where(F.col("found").isNull()))
    )


def stream_first_places(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    delivery: IngestionMode = REPLAY
) -> DataFrame:
    """Append each first place to the stored table once both its claim and play have arrived."""
    job = StreamJob(spark, "first_places", data_dir, out_dir, delivery)
    claims = feeds.get_first_place_scores(job.scores_first)
    plays = job.plays.select(SEEN_PLAYS.columns)

    def apply_batch(site: Workspace, batch: DataFrame) -> Workspace:
        is_claim = F.col("mode").isNotNull()
        new_claims = batch.where(is_claim).select(WAITING_CLAIMS.columns)
        new_plays = batch.where(~is_claim).select(SEEN_PLAYS.columns)
        return update_first_places(site, new_claims, new_plays)

    return job.run(union_by_name([claims, plays]), apply_batch).read(FIRST_PLACES)
