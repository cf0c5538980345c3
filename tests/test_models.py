"""Test iterative ratings against Python reference implementations and ML models on holdout data."""

import math
from collections import Counter, defaultdict
from pathlib import Path
from random import Random

import numpy as np
import pandas as pd
import pytest

from tempoboard.models import recommendations
from tempoboard.models.map_clusters import MapClusters
from tempoboard.plans import maps, moderation, predictions
from tempoboard.sources.tables import MissingTableError
from tempoboard.sql import load_sql
from tests.crowded import generate_edge_case_tables
from tests.support import (
    LARGE_DATA_CONF,
    DAY,
    WEEK,
    T,
    beatmap,
    get_cached_ids,
    play,
    query_rows,
    rows_of,
    settings,
    user,
)

PLAYS, MODE_PLAYS = (f"({load_sql(name)})" for name in ("all_plays", "plays_with_mode"))
RANKED_PUBLIC_PLAYS_SQL = f"""(
    SELECT userid, beatmap_id, time
    FROM {PLAYS} JOIN beatmaps USING (beatmap_md5) JOIN users ON users.id = userid
    WHERE ranked IN (2, 3) AND privileges & 1 = 1 AND time IS NOT NULL
)"""
ML_JOBS = [
    predictions.predict_inactivity,
    predictions.restriction_risk,
    predictions.estimate_missing_pp,
    predictions.suspicious_plays,
    predictions.skill_and_difficulty,
    predictions.player_segments,
    predictions.recommend_beatmaps,
    maps.takeover_prestige,
]


@pytest.fixture(scope="module")
def large(samples):
    return str(samples / "sf0.1")


def compute_roc_auc(df, label_col):
    test_pdf = df.where("split = 'test'").select(label_col, "risk").toPandas()
    positive_ranks = test_pdf.risk.rank()[test_pdf[label_col].astype(bool)]
    num_positives = len(positive_ranks)
    num_negatives = len(test_pdf) - len(positive_ranks)
    return (positive_ranks.mean() - (num_positives + 1) / 2) / num_negatives


def collect_scores_by_key(df, *key_cols):
    return {row[:-1]: row[-1] for row in rows_of(df, *key_cols, df.columns[-1])}


@pytest.mark.parametrize("job", ML_JOBS)
def test_empty_input_returns_no_rows(spark, empty, job):
    assert job(spark, empty).isEmpty()


def test_prestige_matches_reference_pagerank(spark, crowded, as_if_large):
    leads_sql = load_sql("map_lead_history")
    edges = query_rows(
        crowded,
        f"SELECT previous_userid, userid FROM ({leads_sql}) WHERE previous_userid <> userid",
    )
    out_degree, in_degree = (Counter(endpoints) for endpoints in zip(*edges))
    prestige = dict.fromkeys(out_degree + in_degree, 1 / len(out_degree + in_degree))
    assert set(in_degree) - set(out_degree)
    for _ in range(20):
        dangling_mass = sum(
            value for player, value in prestige.items() if not out_degree[player]
        )
        next_prestige = dict.fromkeys(
            prestige, (0.15 + 0.85 * dangling_mass) / len(prestige)
        )
        for src, dst in edges:
            next_prestige[dst] += 0.85 * prestige[src] / out_degree[src]
        prestige = next_prestige

    actual = collect_scores_by_key(
        maps.takeover_prestige(spark, crowded), "userid", "leads_taken", "leads_lost"
    )
    expected = {
        (player, in_degree[player], out_degree[player]): value
        for player, value in prestige.items()
    }
    assert actual == pytest.approx(expected, rel=1e-11)


def test_skill_and_difficulty_match_reference_backfitting(spark, crowded, as_if_large):
    rows = query_rows(
        crowded,
        f"""
        SELECT mode, userid, beatmap_id, accuracy
        FROM {MODE_PLAYS} JOIN beatmaps USING (beatmap_md5)
        WHERE completed = 3 AND userid IS NOT NULL AND accuracy IS NOT NULL
        """,
    )
    plays_pdf = pd.DataFrame(rows, columns=["mode", "player", "map", "accuracy"])
    expected = {}
    mean = plays_pdf.groupby("mode").accuracy.transform("mean")
    effect = 0
    for kind in ["player", "map"] * 10:
        grouped_residuals = (plays_pdf.accuracy - mean - effect).groupby(
            [plays_pdf["mode"], plays_pdf[kind]]
        )
        sizes = grouped_residuals.transform("size")
        effect = grouped_residuals.transform("sum") / (sizes + 5)
        for mode, id, size, value in zip(
            plays_pdf["mode"], plays_pdf[kind], sizes, mean + effect
        ):
            expected[mode, kind, id, size] = value

    result_df = predictions.skill_and_difficulty(spark, crowded)
    actual = collect_scores_by_key(result_df, "mode", "kind", "entity_id", "plays")
    assert actual == pytest.approx(expected, rel=1e-11)


def test_inactivity_model_meets_holdout_auc_threshold(spark, large):
    assert (
        compute_roc_auc(predictions.predict_inactivity(spark, large), "lapsed") >= 0.65
    )


def test_restriction_model_meets_holdout_auc_threshold(spark, large):
    assert (
        compute_roc_auc(predictions.restriction_risk(spark, large), "restricted")
        >= 0.75
    )


def test_estimated_pp_beats_per_mode_mean_baseline_on_holdout(spark, large):
    plays_pdf = predictions.estimate_missing_pp(spark, large).toPandas()
    train = plays_pdf[plays_pdf.split == "train"]
    test = plays_pdf[plays_pdf.split == "test"]
    baseline = test["mode"].map(train.groupby("mode").pp.mean())
    assert (test.pp - test.estimated_pp).abs().mean() <= 0.7 * (
        test.pp - baseline
    ).abs().mean()


def test_inactivity_rows_and_labels_match_sql_without_future_leakage(
    spark, crowded, tables
):
    cutoff = T - 60 * DAY
    result_df = predictions.predict_inactivity(spark, crowded)
    assert rows_of(result_df.drop("risk")) == query_rows(
        crowded,
        f"""
        SELECT userid, cutoff, if(cutoff = {T}, 'live', if(userid % 5 = 0, 'test', 'train')),
               if(cutoff = {T}, NULL, max(time) <= cutoff)
        FROM (SELECT *, unnest([{cutoff}, {T}]) AS cutoff FROM {PLAYS})
        WHERE userid IS NOT NULL AND time <= {T}
        GROUP BY userid, cutoff HAVING bool_or(time > cutoff - {60 * DAY} AND time <= cutoff)
        """,
    )
    modified_tables = generate_edge_case_tables()
    modified_tables["scores"] += [
        play(-id, userid=id, time=cutoff + 1) for id in range(5, 95, 5)
    ]
    rerun_df = predictions.predict_inactivity(spark, tables(**modified_tables))
    risks, rerun_risks = (
        collect_scores_by_key(df.where(df.cutoff == cutoff), "userid")
        for df in (result_df, rerun_df)
    )
    assert risks == pytest.approx(rerun_risks) and all(
        0 <= risk <= 1 for risk in risks.values()
    )


def test_holdout_labels_do_not_affect_restriction_risk(spark, crowded, tables):
    modified_tables = generate_edge_case_tables()
    for row in modified_tables["users"]:
        if row["id"] % 5 == 0:
            row |= {"privileges": 0, "ban_datetime": T}
    result_df = predictions.restriction_risk(spark, crowded)
    rerun_df = predictions.restriction_risk(spark, tables(**modified_tables))
    risks = collect_scores_by_key(result_df, "user_id")
    assert risks == pytest.approx(collect_scores_by_key(rerun_df, "user_id"))
    assert all(0 <= risk <= 1 for risk in risks.values())
    assert rows_of(result_df, "user_id", "restricted") == query_rows(
        crowded,
        f"""
        SELECT id, (privileges & 1 = 0 AND ban_datetime > 0) IS TRUE
        FROM users WHERE id IN (SELECT userid FROM {PLAYS})
        """,
    )


def test_holdout_pp_does_not_affect_estimates_and_saved_model_is_reusable(
    spark, crowded, tables, out_dir
):
    def collect_estimates(data_dir, **options):
        return collect_scores_by_key(
            predictions.estimate_missing_pp(spark, data_dir, **options), "mode", "id"
        )

    def write_modified_pp(id_modulus):
        modified_tables = generate_edge_case_tables()
        for row in modified_tables["scores"]:
            row["pp"] = 9999.0 if row["id"] % id_modulus == 0 else row["pp"]
        return tables(**modified_tables)

    with pytest.raises(MissingTableError):
        collect_estimates(crowded, out_dir=out_dir, reuse_model=True)
    baseline = collect_estimates(crowded, out_dir=out_dir)
    actual = sorted(baseline)
    assert actual == query_rows(
        crowded, f"SELECT mode, id FROM {MODE_PLAYS} WHERE completed = 3"
    )
    assert all(0 <= value < math.inf for value in baseline.values())
    assert collect_estimates(write_modified_pp(id_modulus=5)) == pytest.approx(baseline)
    actual = collect_estimates(
        write_modified_pp(id_modulus=1), out_dir=out_dir, reuse_model=True
    )
    assert actual == pytest.approx(baseline)


def test_suspicious_plays_flags_only_injected_anomalies(spark, tables):
    rng = Random(4)

    def make_random_play(id, userid, pp_multiplier=1.0, **fields):
        map_id = rng.randint(1, 20)
        return play(
            id,
            userid,
            map_id,
            pp=map_id * 30 * pp_multiplier * rng.uniform(0.9, 1.1),
            **fields,
        )

    normal_plays = [make_random_play(id, id % 100) for id in range(100, 4000)]
    injected_plays = [
        make_random_play(1, 7, 4),
        make_random_play(2, 8, accuracy=140.0),
        play(3, 9, 10, pp=300 * 1.42),
        *[make_random_play(id, 9, 1.1) for id in range(50, 70)],
        *[make_random_play(id, 500, 3) for id in range(10, 50)],
    ]
    flagged_df = predictions.suspicious_plays(
        spark, tables(scores=normal_plays + injected_plays)
    )
    expected = [(1, "one_off"), (2, "impossible"), (3, "one_off")]
    expected += [(id, "habitual") for id in range(10, 50)]
    assert rows_of(flagged_df, "id", "reason") == expected


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_segments_are_compact_and_assign_players_to_nearest_centroid(
    spark, samples, scale
):
    players_pdf = predictions.player_segments(spark, str(samples / scale)).toPandas()
    features = players_pdf.drop(columns=["userid", "segment"])
    scaled = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled.groupby(players_pdf.segment).mean()
    assert list(centroids.index) == list(range(6))
    squared_distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert (squared_distances.argmin(axis=1) == players_pdf.segment).mean() >= 0.95
    inertia = squared_distances[np.arange(len(players_pdf)), players_pdf.segment].sum()
    assert inertia <= 0.5 * (scaled**2).to_numpy().sum()


def test_segment_features_handle_nulls(spark, crowded):
    actual = rows_of(predictions.player_segments(spark, crowded).drop("segment"))
    expected = query_rows(
        crowded,
        f"""
        SELECT userid, ln(count(*)), count(*) FILTER (completed = 3) / count(*),
               count(*) FILTER (rx > 0) / count(*), avg(accuracy)
        FROM {PLAYS} WHERE userid IS NOT NULL GROUP BY userid HAVING count(accuracy) > 0
        """,
    )
    assert np.allclose(actual, expected)


def split_play_histories(data_dir):
    """Return the ranked maps each public player played before and after the last week's start."""
    train_maps = defaultdict(set)
    test_maps = defaultdict(set)
    sql = f"SELECT DISTINCT userid, beatmap_id, time <= {T - WEEK} FROM {RANKED_PUBLIC_PLAYS_SQL}"
    for userid, map_id, is_train in query_rows(data_dir, sql):
        (train_maps if is_train else test_maps)[userid].add(map_id)
    return train_maps, test_maps


def collect_recommendations(spark, data_dir):
    """Return each player's recommended maps and scores, ordered by descending score."""
    recs_by_user = defaultdict(list)
    for userid, position, map_id, score in rows_of(
        predictions.recommend_beatmaps(spark, data_dir)
    ):
        recs_by_user[userid].append((-score, map_id))
        assert position == len(recs_by_user[userid]) and math.isfinite(score)
    assert all(recs == sorted(recs) for recs in recs_by_user.values())
    return {
        userid: {id: -neg_score for neg_score, id in recs}
        for userid, recs in recs_by_user.items()
    }


def test_recommendation_hit_rate_beats_popularity_baseline(spark, large):
    train_maps, test_maps = split_play_histories(large)
    player_counts = Counter(
        map_id for played in train_maps.values() for map_id in played
    )
    popular_maps = sorted(
        player_counts, key=lambda map_id: (-player_counts[map_id], map_id)
    )
    recs_by_user = collect_recommendations(spark, large)
    eval_users = train_maps.keys() & test_maps.keys()

    def get_popular_unplayed(played):
        return set(
            [
                map_id
                for map_id in popular_maps[: len(played) + 10]
                if map_id not in played
            ][:10]
        )

    hits = sum(
        bool(recs_by_user[userid].keys() & test_maps[userid]) for userid in eval_users
    )
    assert hits > sum(
        bool(get_popular_unplayed(train_maps[userid]) & test_maps[userid])
        for userid in eval_users
    )


@pytest.mark.parametrize(
    "overrides", [{}, LARGE_DATA_CONF], ids=["small", "as_if_large"]
)
def test_recommendations_match_brute_force_scoring(
    spark, tables, monkeypatch, overrides
):
    rng = Random(7)
    original_fit = recommendations.fit_vectors
    captured_vectors = []
    played = {
        userid: rng.sample(range(400), rng.randint(1, 12)) for userid in range(200)
    }
    # User 200 has three unplayed maps and user 201 has none. Maps only they played tie on score.
    played |= {200: range(3, 420), 201: range(420)}
    pairs = [(userid, map_id) for userid in played for map_id in played[userid]]
    data_dir = tables(
        scores=[
            play(id, *pair, time=T - WEEK - id % 30 * DAY)
            for id, pair in enumerate(pairs)
        ],
        users=list(map(user, played)),
        beatmaps=list(map(beatmap, range(420))),
    )

    def fit_and_capture(history_df):
        cached_before = get_cached_ids(spark)
        vectors = original_fit(history_df)
        assert get_cached_ids(spark) <= cached_before
        captured_vectors.extend(df.collect() for df in vectors)
        return vectors

    monkeypatch.setattr(recommendations, "fit_vectors", fit_and_capture)
    if overrides:
        monkeypatch.setattr(recommendations, "_PIECE_MAPS", 50)
        monkeypatch.setattr(recommendations, "_BLOCK_NUMBERS", 1000)
    with settings(spark, overrides):
        recs_by_user = collect_recommendations(spark, data_dir)
    user_vectors, map_vectors = captured_vectors
    assert len(user_vectors) == len(played) and recs_by_user.keys() == played.keys() - {
        201
    }
    for userid, user_factors in user_vectors:
        unplayed_scores = {
            map_id: bias + math.fsum(u * v for u, v in zip(user_factors, map_factors))
            for map_id, bias, map_factors in map_vectors
            if map_id not in played[userid]
        }
        top_maps = sorted(
            unplayed_scores, key=lambda map_id: (-unplayed_scores[map_id], map_id)
        )[:10]
        recs = recs_by_user.get(userid, {})
        assert list(recs) == top_maps
        assert recs == pytest.approx(
            {map_id: unplayed_scores[map_id] for map_id in top_maps}
        )


@pytest.mark.parametrize("block_pairs, blocks", [(10_000, 4), (500, 6)])
def test_als_uses_more_blocks_than_cores_only_to_limit_memory(
    spark, as_if_large, monkeypatch, block_pairs, blocks
):
    def intercept_fit(als, _):
        raise InterruptedError(als.getNumUserBlocks(), als.getNumItemBlocks())

    history_df = spark.range(3000).selectExpr(
        "id % 50 AS userid", "id AS beatmap_id", "1 last_time"
    )
    monkeypatch.setattr(recommendations.ALS, "fit", intercept_fit)
    monkeypatch.setattr(recommendations, "_FIT_BLOCK_PAIRS", block_pairs)
    with settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        with pytest.raises(InterruptedError) as exc_info:
            recommendations.fit_vectors(history_df)
    assert exc_info.value.args == (blocks, blocks)


def test_cluster_search_stays_exact_and_scores_smaller_fraction_as_map_count_grows():
    rng = np.random.default_rng(0)
    scored_fractions = []
    centroids = rng.normal(size=(40, 16))

    def generate_vectors(count):
        directions = centroids[rng.integers(40, size=count)] + rng.normal(
            0, 0.5, (count, 16)
        )
        return np.vstack([np.zeros(16), directions * rng.lognormal(0, 0.5, (count, 1))])

    user_factors = generate_vectors(200)
    for num_maps in (1000, 8000, 64_000):
        map_factors = generate_vectors(num_maps)
        bias = rng.exponential(size=num_maps + 1)
        clusters = MapClusters(np.arange(num_maps + 1), map_factors, bias)
        _, top_maps, _ = clusters.search(
            user_factors, np.full(201, -np.inf), 10, np.not_equal
        ).found()
        scores = user_factors @ map_factors.T + bias
        np.fill_diagonal(scores, -np.inf)
        assert top_maps.tolist() == np.argsort(-scores, axis=1)[:, :10].ravel().tolist()
        scored_fractions.append(clusters.scored / scores.size)
    assert (
        scored_fractions[0] > 2 * scored_fractions[1] > 4 * scored_fractions[2]
        and scored_fractions[2] < 0.05
    )


def test_recommends_ten_unplayed_maps_per_user_or_all_remaining(
    spark, crowded, as_if_large
):
    train_maps, _ = split_play_histories(crowded)
    known_maps = set().union(*train_maps.values())
    recs_by_user = collect_recommendations(spark, crowded)
    assert recs_by_user.keys() <= train_maps.keys()
    for userid, played in train_maps.items():
        recs = recs_by_user.get(userid, {}).keys()
        assert recs <= known_maps - played and len(recs) == min(
            10, len(known_maps - played)
        )


def test_recommendations_match_user_cluster_and_ignore_plays_after_cutoff(
    spark, tables
):
    rng, maps_per_cluster = Random(5), 50
    pairs = [
        (userid, userid % 3 * maps_per_cluster + offset)
        for userid in range(90)
        for offset in rng.sample(range(maps_per_cluster), 25)
    ]
    dimension_tables = {
        "users": list(map(user, range(90))),
        "beatmaps": list(map(beatmap, range(150))),
    }
    train_plays = [play(id, *pair, time=T - WEEK) for id, pair in enumerate(pairs)]
    recs_by_user = collect_recommendations(
        spark, tables(scores=train_plays, **dimension_tables)
    )
    in_cluster = [
        id // maps_per_cluster == userid % 3
        for userid in recs_by_user
        for id in recs_by_user[userid]
    ]
    assert len(in_cluster) == 900 and sum(in_cluster) >= 0.95 * 900
    later_plays = [play(id, id, on=7, time=T - WEEK + 1) for id in range(90)]
    rerun_recs = collect_recommendations(
        spark, tables(scores=train_plays, scores_ap=later_plays, **dimension_tables)
    )
    assert all(
        rerun_recs[userid] == pytest.approx(recs)
        for userid, recs in recs_by_user.items()
    )


@pytest.mark.parametrize(
    "job",
    [
        predictions.skill_and_difficulty,
        maps.takeover_prestige,
        moderation.linked_account_groups,
    ],
)
def test_iterative_jobs_keep_only_checkpoints_read_by_result(spark, crowded, job):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    checkpoints_before = set(checkpoint_dir.glob("*/*"))
    result_df = job(spark, crowded)
    new_checkpoints = {
        path.name for path in set(checkpoint_dir.glob("*/*")) - checkpoints_before
    }
    assert (
        new_checkpoints == {Path(file).parent.name for file in result_df.inputFiles()}
        and result_df.count()
    )
