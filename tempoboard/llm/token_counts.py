"""Token counting for a byte-level BPE tokenizer, without materializing the tokens.

The tokenizer file is compiled into two deterministic transducers. ``WordSplitter`` pre-tokenizes
texts into words, and ``MergeTransducer`` sums the token counts along each word's transitions. Both
compose per-chunk state maps with a parallel scan, so processing stays vectorized whether the input
is a batch of short texts, one long text or a single very long word.
"""

import json
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tempoboard.llm import arrays
from tempoboard.llm.broadcasts import broadcast_model
from tempoboard.llm.columns import text_or_empty, sanitize_utf8
from tempoboard.llm.merge_transducer import NUM_BYTE_TOKENS, MergeTransducer
from tempoboard.llm.model_files import read_model
from tempoboard.llm.word_splitter import ADDED_TOKEN, END_OF_TEXT, WordSplitter

DEFAULT_TOKENIZER_NAME = "byte_bpe_50k.json"


def count_tokens(
    documents: DataFrame, limit: int = 512, tokenizer_path: str | None = None
) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``over_limit`` columns for each row's full ``text``.

    Counts match the ``tokenizers`` library for the file at ``tokenizer_path``, which defaults to
    one in ``TOKENIZER_DIR``. No BOS or EOS token is added, and an added token that appears in a
    text counts as one token. Null text is treated as empty, a text of exactly ``limit`` tokens is
    not over the limit, and invalid UTF-8 sequences are read as U+FFFD.

    Rows are processed independently without a shuffle, so duplicate rows get the same counts and
    empty input gives empty output. Existing columns with these three names are overwritten.
    """
    spark = documents.sparkSession
    config = json.loads(read_model(spark, tokenizer_path, DEFAULT_TOKENIZER_NAME))
    counter = broadcast_model(spark, TokenCounter(config))

    @F.arrow_udf("long")
    def count_tokens_udf(texts: pa.Array) -> pa.Array:
        return arrays.map_texts(counter.value.count, texts)

    counts = {
        "n_bytes": F.octet_length(text_or_empty("text")).cast("long"),
        "n_tokens": count_tokens_udf(sanitize_utf8("text")),
    }
    return documents.withColumns(counts).withColumn(
        "over_limit", F.col("n_tokens") > limit
    )


class TokenCounter:
    """A compiled tokenizer. Raises ``ValueError`` for settings it cannot reproduce exactly."""

    def __init__(self, config: dict):
        _check_supported(config)
        added_tokens = [token["content"].encode() for token in config["added_tokens"]]
        longest_match_pattern = b"|".join(
            map(re.escape, sorted(added_tokens, key=len, reverse=True))
        )
        self._added = re.compile(longest_match_pattern) if added_tokens else None
        self._splitter = WordSplitter()
        self._merger = MergeTransducer(_parse_merges(config["model"]))

    def count(
        self, texts: pa.Array, window_bytes: int = arrays.SLICE_BYTES
    ) -> pa.Array:
        """Count tokens per text. Working memory scales with the window size or the longest word."""
        joined = bytes([END_OF_TEXT]).join(
            [*texts.cast(pa.large_binary()).to_pylist(), b""]
        )
        joined = (
            self._added.sub(bytes([ADDED_TOKEN]), joined) if self._added else joined
        )
        data = np.frombuffer(joined, np.uint8)
        # Both sentinel bytes count as one token each, so start at -1 to exclude END_OF_TEXT.
        text_ends = np.flatnonzero(data == END_OF_TEXT)
        totals = np.full(len(texts), -1)
        for offsets in self._splitter.words(data, window_bytes):
            words = arrays.to_binary_array(data, offsets).dictionary_encode()
            counts = self._merger.count(words.dictionary)[words.indices.to_numpy()]
            cumulative_counts = arrays.lengths_to_offsets(counts)[
                offsets[:-1].searchsorted(text_ends, "right")
            ]
            totals += np.diff(cumulative_counts, prepend=0)
        return pa.array(totals)


def _check_supported(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported = {
        "a model other than plain BPE": model["type"] != "BPE"
        or any(map(model.get, options)),
        "a normaliser": config["normalizer"],
        "splitting other than byte-level without a prefix space": (
            pre_tokenizer.get("type") != "ByteLevel"
            or pre_tokenizer["add_prefix_space"]
            or not pre_tokenizer.get("use_regex", True)
        ),
        "added tokens that depend on their surroundings": (
            any(
                token[flag]
                for token in added_tokens
                for flag in ("single_word", "lstrip", "rstrip")
            )
            or len({token["normalized"] for token in added_tokens}) > 1
        ),
    }
    if violations := [feature for feature, is_used in unsupported.items() if is_used]:
        raise ValueError(f"Cannot compile a tokenizer with {' or '.join(violations)}")


def _parse_merges(model: dict) -> list[tuple[int, int]]:
    """Parse the BPE merges into pairs of internal token IDs."""
    # The file stores printable bytes as themselves and maps the rest to code points from U+0100 up.
    remapped_bytes = [
        byte
        for byte in range(NUM_BYTE_TOKENS)
        if not chr(byte).isprintable() or chr(byte) == " "
    ]
    token_ids = {
        chr(
            NUM_BYTE_TOKENS + remapped_bytes.index(byte)
            if byte in remapped_bytes
            else byte
        ): byte
        for byte in range(NUM_BYTE_TOKENS)
    }
    if not token_ids.keys() <= model["vocab"].keys():
        raise ValueError("Cannot compile a tokenizer that lacks a token for some byte")
    merges = []
    for merge in model["merges"]:
        left, right = merge.split(" ") if isinstance(merge, str) else merge
        if left not in token_ids or right not in token_ids or left + right in token_ids:
            raise ValueError(
                f"The merge of {left} and {right} is out of order or repeats a token"
            )
        merges.append((token_ids[left], token_ids[right]))
        token_ids[left + right] = len(token_ids)
    return merges
