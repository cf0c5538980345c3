"""Tests that key prefiltering loses no rows or matches and limits similarity search shuffles."""

from tempoboard.operators import sieve
from tempoboard.operators.similarity import MIN_SIMILARITY, candidate_pairs
from tests.support import rows_of, measure_shuffle_bytes, collect_sorted_values


def test_prefilter_splits_candidates_from_unmatched_rows_across_key_types(spark):
    df = spark.range(2000).selectExpr("nullif(id div 2, 7) AS key", "id")
    keys_df = spark.createDataFrame([(3,), (3,), (None,), (-1,)], "key int")
    candidates_df, unmatched_df = sieve.prefilter_by_key(df, keys_df, ["key"])
    assert rows_of(candidates_df) == [(None, 14), (None, 15), (3, 6), (3, 7)]
    assert rows_of(candidates_df.union(unmatched_df)) == rows_of(df)
    assert rows_of(
        sieve.prefilter_by_key(df, keys_df.limit(0), ["key"]).others
    ) == rows_of(df)


def test_saturated_filter_passes_all_rows(spark, monkeypatch):
    monkeypatch.setattr(sieve, "_SLOTS", 1)
    candidates_df, unmatched_df = sieve.prefilter_by_key(
        spark.range(2000), spark.range(1000), ["id"]
    )
    assert (
        collect_sorted_values(candidates_df, "id") == list(range(2000))
        and unmatched_df.isEmpty()
    )


def test_candidate_pairs_shuffle_size_stays_close_to_bucket_data_size(
    spark, as_if_large
):
    # One map has thousands of players. The others have six each; maps 0 and 1 share the same six.
    map_players = spark.range(24_000).selectExpr(
        "least(id div 6, 3000) AS beatmap_id", "if(id < 12, id % 6, id) AS userid"
    )

    def search():
        assert rows_of(candidate_pairs(map_players, MIN_SIMILARITY, 5)) == [
            (0, 1, 6, 6)
        ]

    assert measure_shuffle_bytes(spark, search) < 3000 * 160 * 20
