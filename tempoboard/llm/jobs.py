"""Jobs that run the corpus operators on a directory with one ``NAME.parquet`` per table.

The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic),
``embeddings`` (vec_id, embedding, label), ``pages`` (page_id, url) and ``conversations`` (conv_id,
turn, role, text). Models are trained on all but one fold of the documents. That fold is flagged as
``held_out`` in the output so that it can be used for evaluation.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tempoboard.llm import (
    chat,
    language_id,
    mixing,
    near_duplicates,
    quality_classifier,
    quality_rules,
    top_k,
    toxicity,
    url_filter,
)
from tempoboard.llm.collocations import CollocationConfig, mine_collocations
from tempoboard.llm.hard_negatives import MiningConfig, mine_hard_negatives
from tempoboard.llm.networks import Classifier
from tempoboard.llm.token_counts import count_tokens
from tempoboard.llm.tokenizer import Tokenizer
from tempoboard.llm.vectors import quantize
from tempoboard.storage.scratch import materialize

DEFAULT_RECIPE = mixing.MixConfig(weights=(5, 2, 1), budget=1.0, max_repeats=3)
# Each rule is (action, host, path prefix).
DEFAULT_URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named corpus table from Parquet."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def _is_held_out(fold: int, num_folds: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds == fold).alias(
        "held_out"
    )


def _read_labels(
    spark: SparkSession, data_dir: str, label_col: str, held_out: Column
) -> DataFrame:
    labels = read_table(spark, data_dir, "labels").where(~held_out)
    return labels.select("doc_id", F.col(label_col).cast("int").alias("label"))


def nearest_embeddings(
    spark: SparkSession, data_dir: str, k: int = 10, query_every: int = 100
) -> DataFrame:
    """Return the top k neighbours by inner product for each id divisible by ``query_every``."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize(F.col("embedding")).alias("embedding")
    )
    return top_k.top_k_products(
        vectors.where(F.col("vec_id") % query_every == 0), vectors, k
    )


def encoded_documents(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's ``token_ids``, token count and round-trip decoding check."""
    encoded = Tokenizer(spark, model_path).encode_checked("text").alias("encoded")
    tokens = read_table(spark, data_dir, "documents").select("doc_id", encoded)
    return tokens.select("doc_id", "encoded.*").withColumn(
        "n_tokens", F.size("token_ids")
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the quality rules."""
    return quality_rules.judge_quality(read_table(spark, data_dir, "documents"))


def url_verdicts(
    spark: SparkSession,
    data_dir: str,
    rules: Sequence[tuple[str, str, str]] = DEFAULT_URL_RULES,
) -> DataFrame:
    """Return each page's host, path and best-matching rule, and whether the page is allowed."""
    columns = [pa.array([rule[i] for rule in rules], pa.string()) for i in range(3)]
    rules_df = spark.createDataFrame(pa.table(columns, ["action", "host", "path"]))
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages, rules_df).drop("url")


def document_languages(
    spark: SparkSession, data_dir: str, max_languages: int = 1000
) -> DataFrame:
    """Return each document's dominant language and its language spans."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _is_held_out(2, 4)
    model = language_id.train_language_model(documents.where(~held_out), max_languages)
    return language_id.identify_languages(
        documents.select("doc_id", held_out, "text"), model
    ).drop("text")


def quality_model(spark: SparkSession, data_dir: str) -> Classifier:
    """Train the quality classifier on the labelled documents that are not held out."""
    labels = _read_labels(spark, data_dir, "quality", _is_held_out(2, 4))
    documents = read_table(spark, data_dir, "documents")
    return quality_classifier.train_quality_classifier(documents, labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and whether it passes the threshold."""
    texts = read_table(spark, data_dir, "documents").select(
        "doc_id", _is_held_out(2, 4), "text"
    )
    return quality_classifier.score_quality(texts, quality_model(spark, data_dir)).drop(
        "text"
    )


def duplicate_groups(
    spark: SparkSession, data_dir: str, similarity: float = 0.85
) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication keeps the document."""
    documents = read_table(spark, data_dir, "documents")
    return near_duplicates.near_duplicate_groups(documents, similarity)


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation as training text with its loss mask spans."""
    events = chat.events_from_turns(read_table(spark, data_dir, "conversations"))
    return chat.render_conversations(chat.replay_events(events))


def conversation_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts and digests from ``formatted_conversations`` to audit a training set."""
    return chat.fingerprints(formatted_conversations(spark, data_dir))


def source_mix(
    spark: SparkSession, data_dir: str, config: mixing.MixConfig = DEFAULT_RECIPE
) -> DataFrame:
    """Return the number of words that the data mix takes from each document."""
    return mixing.plan_mix(read_table(spark, data_dir, "documents"), config)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and a flag based on per-language thresholds."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _is_held_out(0, 5)
    labels = _read_labels(spark, data_dir, "toxic", held_out)
    train_labels, calibration_labels = toxicity.split_for_calibration(labels)
    model = toxicity.train_toxicity_classifier(documents, train_labels)
    texts = documents.select("doc_id", held_out, "lang", "text")
    scored = materialize(toxicity.score_toxicity(texts, model).drop("text"))
    thresholds = toxicity.calibrate(scored.join(calibration_labels, "doc_id"))
    return toxicity.flag_toxic(scored, thresholds).drop("lang")


def token_counts(
    spark: SparkSession,
    data_dir: str,
    limit: int = 512,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds the context ``limit``."""
    texts = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return count_tokens(texts, limit, tokenizer_path).drop("text")


def top_collocations(
    spark: SparkSession, data_dir: str, config: CollocationConfig = CollocationConfig()
) -> DataFrame:
    """Return the top-scoring collocations for each language."""
    return mine_collocations(read_table(spark, data_dir, "documents"), config)


def hard_negatives(
    spark: SparkSession, data_dir: str, mining: MiningConfig = MiningConfig()
) -> DataFrame:
    """Return (anchor, positive, hard negative) training triples for every hundredth embedding."""
    return build_triples(read_table(spark, data_dir, "embeddings"), mining)


def build_triples(
    embeddings: DataFrame,
    mining: MiningConfig = MiningConfig(),
    anchor_every: int = 100,
    scale: int = 256,
) -> DataFrame:
    """Quantize the embeddings (scale, then floor) and mine triples as in ``hard_negatives``."""
    vectors = embeddings.withColumn("embedding", quantize(F.col("embedding"), scale))
    return mine_hard_negatives(
        vectors.where(F.col("vec_id") % anchor_every == 0), vectors, mining
    )
