import json
import os
import random
from itertools import product
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tempoboard.llm import jobs, merge_transducer
from tempoboard.llm.model_files import TOKENIZER_DIR_ENV_VAR
from tempoboard.llm.token_counts import (
    DEFAULT_TOKENIZER_NAME,
    TokenCounter,
    count_tokens,
)
from tests.llm.support import EDGE_CASE_TEXTS, make_documents_df, prose
from tests.support import rows_of

FRAGMENTS = [*" \n\t 　'stmdrvelSa1²-=.é中😀́\x1c\x85�", "<|endoftext|>", "<|", "the"]


def load_tokenizer_definition(filename):
    return json.loads(
        (Path(os.environ[TOKENIZER_DIR_ENV_VAR]) / filename).read_text(encoding="utf-8")
    )


@pytest.fixture(scope="module")
def definition():
    return load_tokenizer_definition(DEFAULT_TOKENIZER_NAME)


@pytest.fixture(scope="module")
def counter(definition):
    return TokenCounter(definition)


def reference_token_counts(definition, texts):
    tokenizer = Tokenizer.from_str(json.dumps(definition))
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [len(encoding) for encoding in encodings]


def test_counts_match_reference_for_all_short_character_class_sequences(
    definition, counter
):
    alphabet = [*" \n'srelx1-", "<|endoftext|>"]
    texts = [
        "".join(parts)
        for length in range(6)
        for parts in product(alphabet, repeat=length)
    ]
    assert counter.count(pa.array(texts)).to_pylist() == reference_token_counts(
        definition, texts
    )


@pytest.mark.parametrize("window, count", [(1 << 20, 5000), (7, 100)])
def test_counts_match_reference_regardless_of_window_boundaries(
    definition, counter, window, count
):
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=n % 60)) for n in range(count)]
    assert counter.count(pa.array(texts), window).to_pylist() == reference_token_counts(
        definition, texts
    )


def test_character_classes_match_reference_across_unicode_planes(definition, counter):
    code_points = [
        point for point in range(0, 0x110000, 37) if not 0xD800 <= point < 0xE000
    ]
    texts = [f"a{chr(point)}'s  {chr(point)}" for point in code_points]
    assert counter.count(pa.array(texts)).to_pylist() == reference_token_counts(
        definition, texts
    )


def test_long_words_preserve_state_across_chunks(definition, counter):
    rng = random.Random(1)
    patterns = ["a", "ab", "-", "=", " ", "\n", "0", "中", "😀", "the", "ÃÂ", "_."]
    texts = [pattern * n for pattern in patterns for n in (*range(1, 140, 3), 20_001)]
    texts += ["x" + "a" * 100_000, prose(0, 20_000).replace(" ", "")]
    texts += [
        "".join(rng.choices(alphabet, k=30_000)) for alphabet in ("01", "-=", "aeinrst")
    ]
    assert counter.count(pa.array(texts)).to_pylist() == reference_token_counts(
        definition, texts
    )


@pytest.mark.parametrize("seed", range(3))
def test_counts_match_reference_for_synthetic_merges_with_unreachable_tokens(
    definition, seed, monkeypatch
):
    monkeypatch.setattr(merge_transducer, "_KEPT_TRANSITIONS", 10)
    monkeypatch.setattr(merge_transducer, "_CHUNK_BYTES", 3)
    rng = random.Random(seed)
    tokens = ["a", "b"]
    merges = []
    while len(merges) < 40:
        left, right = rng.choices(tokens, k=2)
        if left + right not in tokens and len(left + right) < 8:
            merges.append([left, right])
            tokens.append(left + right)
    base_tokens = [token for token in definition["model"]["vocab"] if len(token) == 1]
    vocabulary = {
        token: token_id for token_id, token in enumerate(base_tokens + tokens[2:])
    }
    model = definition["model"] | {"vocab": vocabulary, "merges": merges}
    synthetic_definition = definition | {"model": model, "added_tokens": []}
    texts = ["".join(rng.choices("ab", k=n % 50)) for n in range(1000)]
    actual = TokenCounter(synthetic_definition).count(pa.array(texts), 4096)
    assert actual.to_pylist() == reference_token_counts(synthetic_definition, texts)


def test_rejects_tokenizer_that_cannot_be_compiled_exactly(definition):
    with pytest.raises(ValueError, match="normaliser"):
        TokenCounter(load_tokenizer_definition("word_bpe_49k.json"))
    reversed_merges_model = definition["model"] | {
        "merges": definition["model"]["merges"][::-1]
    }
    with pytest.raises(ValueError, match="out of order"):
        TokenCounter(definition | {"model": reversed_merges_model})


def test_handles_edge_case_texts_duplicates_conflicting_columns_and_token_limit(
    spark, definition
):
    texts = [*EDGE_CASE_TEXTS, *[" the" * 512] * 2, " the" * 513, prose(0, 500_000)]
    documents_df = make_documents_df(spark, texts, n_tokens=["mine"] * len(texts))
    # This text is intentionally invalid UTF-8.
    invalid_utf8_columns = {"doc_id": F.lit(99), "text": F.expr("string(X'61FF')")}
    counts_df = count_tokens(
        documents_df.union(documents_df.limit(1).withColumns(invalid_utf8_columns))
    )
    expected = [
        (id, len((text or "").encode()), count, count > 512)
        for id, (text, count) in enumerate(
            zip(texts, reference_token_counts(definition, texts))
        )
    ]
    expected.append((99, 2, *reference_token_counts(definition, ["a�"]), False))
    assert rows_of(counts_df, "doc_id", "n_bytes", "n_tokens", "over_limit") == expected
    assert [count for _, _, count, _ in expected[-4:-2]] == [512, 513]
    assert count_tokens(documents_df.limit(0)).collect() == []


def test_missing_tokenizer_error_includes_env_var_and_filename(spark, monkeypatch):
    monkeypatch.delenv(TOKENIZER_DIR_ENV_VAR)
    with pytest.raises(
        FileNotFoundError, match=f"{TOKENIZER_DIR_ENV_VAR}.*{DEFAULT_TOKENIZER_NAME}"
    ):
        count_tokens(make_documents_df(spark, ["text"]))


def test_job_matches_reference(spark, samples, definition):
    data_dir = str(samples / "sf0.01")
    ids, texts = zip(
        *rows_of(jobs.read_table(spark, data_dir, "documents"), "doc_id", "text")
    )
    actual = rows_of(jobs.token_counts(spark, data_dir), "doc_id", "n_tokens")
    assert actual == list(zip(ids, reference_token_counts(definition, texts)))
