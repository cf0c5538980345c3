import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tempoboard.llm import jobs
from tempoboard.llm.mixing import MixConfig, apportion, mix_documents, plan_mix
from tests.llm.support import make_documents_df
from tests.support import LARGE_DATA_CONF, rows_of, settings


def reference_budget_allocation(sizes, weights, budget):
    targets, uncapped = {}, dict(weights)
    while uncapped:
        rate = (budget - sum(targets.values())) / sum(uncapped.values())
        capped = {
            name: 3 * sizes[name]
            for name in uncapped
            if rate * uncapped[name] > 3 * sizes[name]
        }
        if not capped:
            return targets | {name: rate * weight for name, weight in uncapped.items()}
        targets |= capped
        uncapped = {
            name: weight for name, weight in uncapped.items() if name not in capped
        }
    return targets


def reference_apportionment(seats, votes):
    allocation = Counter()
    for _ in range(seats):
        allocation[
            max(
                sorted(votes),
                key=lambda p: Fraction(votes[p]) / (2 * allocation[p] + 1),
            )
        ] += 1
    return allocation


def test_apportionment_matches_sequential_sainte_lague(spark, as_if_large):
    rng, rows, expected = random.Random(0), [], []
    for group_id in range(30):
        votes = [*rng.choices([0, 1, 3, 3, 10, 77, 5000], k=rng.choice([1, 4, 60])), 2]
        seats = rng.choice([0, 1, 7, 40, 300])
        allocation = reference_apportionment(seats, dict(enumerate(votes)))
        rows += [(group_id, party, count, seats) for party, count in enumerate(votes)]
        expected += [
            (group_id, party, count, allocation[party])
            for party, count in enumerate(votes)
        ]
    votes_df = spark.createDataFrame(
        rows, "house int, party int, votes long, seats long"
    )
    assert rows_of(apportion(votes_df, "house", "party", "votes", "seats")) == expected


def test_sources_reach_targets_regardless_of_partitioning(spark):
    rng = random.Random(1)
    doc_counts = {"B": 12, "a": 400, "b": 60, "empty": 3, "ｚ": 30, "😀": 90, None: 150}
    sources = [name for name, count in doc_counts.items() for _ in range(count)]
    lengths = [
        0 if name == "empty" else rng.choice([0, 1, 40, 200]) for name in sources
    ]
    lengths[20] = 30_000
    texts = [
        "w " * length if length else rng.choice([None, "", " "]) for length in lengths
    ]
    documents_df = make_documents_df(spark, texts, source=sources)
    config = MixConfig((5, 2, 1), block_words=2, shard_documents=50)
    plan_rows = rows_of(plan_mix(documents_df, config))

    sizes, sampled_words = Counter(), Counter()
    for name, length in zip(sources, lengths):
        sizes[name] += length
    targets = reference_budget_allocation(
        sizes, zip(doc_counts, [5, 2, 1] * 3), sum(lengths)
    )
    for row, name, length in zip(plan_rows, sources, lengths, strict=True):
        _, size, source_size, target, num_words, _ = row
        assert (size, source_size, target) == (
            length,
            sizes[name],
            pytest.approx(targets[name]),
        )
        assert 0 <= num_words <= 3 * size
        sampled_words[name] += num_words
    assert sampled_words == pytest.approx(targets, abs=2)
    with settings(spark, LARGE_DATA_CONF):
        assert rows_of(plan_mix(documents_df.repartition(7), config)) == plan_rows


def test_sampling_matches_word_level_circular_scan_of_each_shard(spark):
    rng = random.Random(2)
    config = MixConfig({"a": 2, "b": 1}, shard_documents=10, seed=3)
    sources = ["a"] * 30 + ["b"] * 50
    block_size = config.block_words
    lengths = [rng.choice([0, 1, 9, 70]) for _ in sources]
    documents_df = make_documents_df(spark, ["w " * n for n in lengths], source=sources)
    doc_hash = F.xxhash64(F.lit(config.seed), "doc_id", "text")
    shard = F.pmod(doc_hash, F.when(F.col("source") == "a", 3).otherwise(5))
    start_hash = F.xxhash64(F.lit(config.seed), F.lit(False), "source", shard)
    shard_words = defaultdict(lambda: defaultdict(list))
    start_hashes = {}
    for _, id, source, shard_id, hash_value in rows_of(
        documents_df, doc_hash, "doc_id", "source", shard, start_hash
    ):
        shard_words[source][shard_id] += [
            (id, word_index) for word_index in range(lengths[id])
        ]
        start_hashes[source, shard_id] = hash_value

    sampled_words, copies = Counter(), Counter()
    for source, quota in reference_apportionment(
        round(sum(lengths) / block_size), config.weights
    ).items():
        shard_sizes = {
            shard_id: len(words) for shard_id, words in shard_words[source].items()
        }
        for shard_id, num_blocks in reference_apportionment(quota, shard_sizes).items():
            words = shard_words[source][shard_id]
            start = (
                start_hashes[source, shard_id]
                % -(-len(words) // block_size)
                * block_size
            )
            for position in range(
                start, start + min(num_blocks * block_size, 3 * len(words))
            ):
                id, word_index = words[position % len(words)]
                sampled_words[id] += 1
                copies[id] += word_index == lengths[id] // 2
    expected = [(id, sampled_words[id], copies[id]) for id in range(len(sources))]
    assert (
        rows_of(plan_mix(documents_df, config), "doc_id", "taken", "copies") == expected
    )


def test_plan_overwrites_conflicting_columns_and_handles_empty_input(spark):
    documents_df = make_documents_df(spark, ["w " * 32], size=["mine"], lot=["mine"])
    plan_df = plan_mix(documents_df, MixConfig((1,)), carry=["lot", "size"])
    assert rows_of(plan_df) == [("mine", 32, 32, 32.0, 32, 1)]
    assert plan_mix(documents_df.limit(0), MixConfig((1,))).collect() == []


def test_job_samples_each_source_within_one_block_of_target(spark, samples):
    plan_df = jobs.source_mix(spark, str(samples / "sf0.01"))
    source_totals = rows_of(plan_df.groupBy("source_size", "target").sum("taken"))
    assert sum(size - target for size, target, _ in source_totals) == pytest.approx(
        0, abs=1e-3
    )
    deviations = [
        abs(sampled_words - target) for _, target, sampled_words in source_totals
    ]
    assert max(deviations) < jobs.DEFAULT_RECIPE.block_words


def test_mix_upsamples_whole_documents_and_preserves_input_columns(spark):
    sources = ["small"] * 2 + ["large"] * 20 + ["unnamed"] * 2
    conflicting_columns = {name: ["mine"] * 24 for name in ("size", "copies", "row")}
    documents_df = make_documents_df(
        spark,
        ["w " * 10] * 24,
        doc_id=[0, *range(23)],
        source=sources,
        **conflicting_columns,
    )
    mixed_df = mix_documents(documents_df, MixConfig({"small": 1, "large": 1}))
    assert mixed_df.dtypes == documents_df.dtypes
    copies = Counter(rows_of(mixed_df, "source", "size"))
    assert copies == {("small", "mine"): 6, ("large", "mine"): pytest.approx(18, abs=1)}


@pytest.mark.parametrize("rate", [0.25, 0.75, 1.25])
def test_documents_are_sampled_at_source_rate_regardless_of_length(spark, rate):
    lengths, num_sources = [200, *[10] * 10, 0], 400
    texts = ["w " * length for length in lengths] * num_sources
    sources = [f"source{n}" for n in range(num_sources) for _ in lengths]
    config = MixConfig((1,), budget=rate, block_words=1)
    plan_df = plan_mix(make_documents_df(spark, texts, source=sources), config)
    copies_by_size = Counter()
    for size, copies in rows_of(plan_df, "size", "copies"):
        assert abs(copies - rate) < 1 if size else copies == 0
        copies_by_size[size] += copies
    for size in (200, 10):
        assert copies_by_size[size] / (
            num_sources * lengths.count(size)
        ) == pytest.approx(rate, abs=0.07)


def test_mix_config_rejects_empty_weights():
    with pytest.raises(ValueError):
        MixConfig(())
