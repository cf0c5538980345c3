"""Corpus pipeline from raw documents to token ids: two quality filters, dedup, mixing, encoding.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables,
and processes the full output of the previous stage. All stages except the last preserve their
input columns, regardless of column names. Every stage returns an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempoboard.llm import (
    jobs,
    mixing,
    near_duplicates,
    quality_classifier,
    quality_rules,
)
from tempoboard.llm.model_files import read_model
from tempoboard.llm.tokenizer import DEFAULT_MODEL_NAME, Tokenizer
from tempoboard.storage.scratch import materialize, scratch_scope


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short, empty, null and repetitive texts, and outliers within a language and source."""
    return quality_rules.keep_by_rules(docs)


def filter_by_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents rejected by the quality classifier. Null text is scored as empty.

    The classifier is trained on the unfiltered corpus, since the rules leave few negative examples.
    """
    return quality_classifier.keep_by_classifier(
        docs, jobs.quality_model(spark, sf_dir)
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster, with the lowest id, and all texts without words."""
    return near_duplicates.drop_near_duplicates(docs, similarity=0.8)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents to match the source weights, dropping empty ones."""
    return mixing.mix_documents(docs, jobs.DEFAULT_RECIPE)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with ``token_ids`` (empty for null) and verify that they decode."""
    encoded = Tokenizer(spark).encode_checked("text").alias("encoded")
    tokens = docs.select("doc_id", "lang", "source", encoded).select("*", "encoded.*")
    return tokens.drop("encoded").withColumn("n_tokens", F.size("token_ids"))


STAGES = [
    ("quality_rules", filter_by_rules),
    ("quality_classifier", filter_by_classifier),
    ("near_duplicates", deduplicate),
    ("source_mixing", mix_sources),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet.

    Files are written under ``spark.checkpoint.dir``, and only the last stage's are retained.
    Fails before the first stage if the tokenizer model is missing.
    """
    read_model(spark, None, DEFAULT_MODEL_NAME)
    docs = jobs.read_table(spark, sf_dir, "documents")
    with scratch_scope(spark) as retain_final_output:
        for _, stage in STAGES:
            with scratch_scope(spark) as retain_stage_output:
                docs = retain_stage_output(materialize(stage(spark, docs, sf_dir)))
        return retain_final_output(docs)
