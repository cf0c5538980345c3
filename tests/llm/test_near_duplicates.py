import random
import string
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tempoboard.llm import jobs, near_duplicates
from tempoboard.llm.minhash import MinHash
from tempoboard.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tempoboard.llm.prefix_index import prefix_index
from tempoboard.llm.tile_linker import TileLinker
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    split_words,
    table,
)
from tests.support import rows_of

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def reference_near_duplicates(texts, threshold_percent):
    shingle_sets = []
    for text in texts:
        words = split_words((text or "").translate(ASCII_LOWERCASE_TABLE))
        shingle_sets.append(
            {
                " ".join(words[n : n + 5])
                for n in range(max(len(words) - 4, bool(words)))
            }
        )
    component_ids = list(range(len(texts)))
    for (a, set_a), (b, set_b) in combinations(enumerate(shingle_sets), 2):
        overlap = len(set_a & set_b) if component_ids[a] != component_ids[b] else 0
        if overlap and 100 * overlap >= threshold_percent * (
            len(set_a) + len(set_b) - overlap
        ):
            low, high = sorted([component_ids[a], component_ids[b]])
            component_ids = [low if label == high else label for label in component_ids]
    return [
        (id, len(shingle_sets[id]), label, id == label)
        for id, label in enumerate(component_ids)
    ]


def apply_random_edits(text, rng, num_edits):
    words = text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = rng.choice(["x", "y"])
    return " ".join(words)


@pytest.mark.parametrize("chunk_errors", [0, 1, 2])
def test_at_least_one_probe_matches_when_errors_are_within_radius(chunk_errors):
    rng, minhash = random.Random(0), MinHash()
    radius = minhash.radius(0.85, 1e-6)
    probes = minhash.probes(radius, chunk_errors)
    evenly_spaced_errors = [
        {(shift + n * 128 // radius) % 128 for n in range(radius)}
        for shift in range(128)
    ]
    for errors in evenly_spaced_errors + [
        set(rng.sample(range(128), radius)) for _ in range(2000)
    ]:
        assert any(errors.isdisjoint(positions) for positions in probes)


def test_signatures_at_hamming_radius_share_a_bucket(spark):
    rng = np.random.default_rng(0)
    minhash = MinHash()
    radius = 41
    symbols = np.tile(rng.integers(1 << minhash.bits, size=128), (129, 1))
    for shift in range(128):
        positions = (shift + np.arange(radius) * 128 // radius) % 128
        symbols[shift + 1, positions] ^= 1 << rng.integers(minhash.bits, size=radius)
    bit_planes = [
        np.packbits(symbols >> bit & 1, 1, bitorder="little")
        for bit in range(minhash.bits)
    ]
    signatures = np.hstack(bit_planes).view("<i8").tolist()
    signatures_df = table(spark, id=range(129), signature=signatures)
    distance = minhash.distance(F.col("signature"), F.lit(signatures[0]))
    assert rows_of(signatures_df, distance) == [(0,)] + [(radius,)] * 128
    index_df = minhash.index(signatures_df, radius)
    candidates_df = index_df.join(index_df.where("id = 0"), "bucket", "semi")
    assert candidates_df.select("id").distinct().count() == 129


def test_groups_match_reference_for_variants_chains_and_shared_passages(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "_BLOCK_SHINGLES", 6000)
    rng = random.Random(0)
    variants = [
        apply_random_edits(prose(1, 150), rng, rng.randint(1, 3)) for _ in range(120)
    ]
    chain_words = prose(2, 800).split()
    chain = [" ".join(chain_words[start : start + 100]) for start in range(0, 700, 7)]
    shared_passage_texts = [
        f"{prose(3, 70)} {prose(100 + n, 1 + n % 25)}" for n in range(80)
    ]
    boundary_texts = [
        prose(seed, n) for seed, n in [(4, 104), (4, 89), (5, 104), (5, 88)]
    ]
    short_texts = [
        "One  two",
        "ONE\ntwo ",
        "one two three",
        "É",
        "é",
        "a " * 5,
        "a " * 50,
        "a " * 4,
    ]
    long_texts = [
        prose(6, 50_000),
        prose(6, 47_000),
        prose(6, 20_000) + prose(7, 30_000),
    ]
    texts = (
        variants
        + chain
        + shared_passage_texts
        + boundary_texts
        + short_texts
        + long_texts
        + EDGE_CASE_TEXTS * 2
    )
    texts += [prose(8)] * 150
    rng.shuffle(texts)
    groups_df = near_duplicate_groups(make_documents_df(spark, texts), 0.85)
    assert rows_of(groups_df) == reference_near_duplicates(texts, 85)


@pytest.mark.parametrize("similarity", [Fraction(1, 2), Fraction(17, 20)])
def test_similar_sets_share_a_prefix_index_bucket(spark, similarity):
    rng = random.Random(0)
    base_sets = [rng.sample(range(150), rng.choice([2, 20, 40])) for _ in range(12)]
    subsets = [
        rng.sample(base, rng.randint(len(base) * 3 // 4, len(base)))
        for base in base_sets * 25
    ]
    shingle_sets = [
        {*subset, *rng.sample(range(999), rng.randrange(3))} for subset in subsets
    ]
    shingles_df = table(
        spark,
        id=range(300),
        set=[0] * 300,
        size=map(len, shingle_sets),
        shingles=map(list, shingle_sets),
    )
    buckets = [set() for _ in shingle_sets]
    for bucket, id in rows_of(prefix_index(shingles_df, similarity)):
        buckets[id].add(bucket)
    pairs = combinations(enumerate(shingle_sets), 2)
    similar_pairs = [
        (a, b) for (a, x), (b, y) in pairs if len(x & y) >= similarity * len(x | y)
    ]
    assert len(similar_pairs) > 100 and all(
        buckets[a] & buckets[b] for a, b in similar_pairs
    )


@pytest.mark.parametrize("header_words, own_words", [(40, 31), (100, 16)])
def test_linker_input_scales_linearly_for_pages_with_shared_header(
    spark, monkeypatch, header_words, own_words
):
    rows_received = spark.sparkContext.accumulator(0)

    class CountingLinker(TileLinker):
        def link(self, rows):
            rows_received.add(len(rows))
            return super().link(rows)

    def count_linker_input_rows(num_pages):
        pages = [
            f"{prose(0, header_words)} {prose(n + 1, own_words)}"
            for n in range(num_pages)
        ]
        paired_texts = [text for page in pages for text in (page, f"{page} x")]
        initial_count = rows_received.value
        groups_df = near_duplicate_groups(make_documents_df(spark, paired_texts))
        assert rows_of(groups_df, "doc_id", "component_id") == [
            (n, n & ~1) for n in range(2 * num_pages)
        ]
        return rows_received.value - initial_count

    monkeypatch.setattr(near_duplicates, "TileLinker", CountingLinker)
    small_run_rows = count_linker_input_rows(1000)
    large_run_rows = count_linker_input_rows(4000)
    assert large_run_rows <= 5 * small_run_rows and large_run_rows <= 4 * 8000


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(make_documents_df(spark, [])).collect() == []


def test_deduplication_keeps_one_row_per_group_and_preserves_input_columns(spark):
    rows = [
        (-5, prose(1, 100)),
        (2**40, prose(1, 95)),
        (7, prose(2)),
        (7, prose(2)),
        (8, None),
    ]
    ids, texts = zip(*rows, (9, None), (None, prose(1, 100)))
    conflicting_columns = {name: ["mine"] * 7 for name in ("id", "kept", "row", "slot")}
    documents_df = make_documents_df(spark, texts, doc_id=ids, **conflicting_columns)
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.dtypes == documents_df.dtypes
    assert rows_of(deduplicated_df, "doc_id", "id") == [
        (id, "mine") for id in (None, -5, 7, 8, 9)
    ]


def test_job_matches_reference(spark, samples):
    data_dir = str(samples / "sf0.001")
    texts = [
        text
        for _, text in rows_of(
            jobs.read_table(spark, data_dir, "documents"), "doc_id", "text"
        )
    ]
    assert rows_of(jobs.duplicate_groups(spark, data_dir)) == reference_near_duplicates(
        texts, 85
    )
