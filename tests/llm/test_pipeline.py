import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tempoboard.llm.tokenizer import Tokenizer
from tests.llm.support import EDGE_CASE_TEXTS, make_documents_df, junk, prose, table
from tests.support import rows_of, settings


def stuttering(seed):
    """Return corrupted text that passes the quality rules, so only the classifier can reject it."""
    return prose(seed).replace(" ", "? ")


@pytest.fixture
def corpus(spark, tmp_path):
    def write_corpus(documents_df, quality_labels):
        documents_df.write.parquet(f"{tmp_path}/documents.parquet")
        labels_df = table(
            spark, doc_id=range(len(quality_labels)), label=quality_labels
        )
        labels_df.withColumnRenamed("label", "quality").write.parquet(
            f"{tmp_path}/labels.parquet"
        )
        return str(tmp_path)

    return write_corpus


def test_pipeline_applies_all_stages(spark, corpus, tmp_path):
    good_texts = [prose(n, 100) for n in range(119)] + [prose(119, 3000)]
    bad_texts = [*map(junk, range(200, 212)), *map(stuttering, range(300, 320))]
    duplicates = [good_texts[0], good_texts[1] + " more"]
    texts = good_texts + bad_texts + duplicates + EDGE_CASE_TEXTS
    sources = ["books" if n < 10 else None for n in range(len(texts))]
    conflicting_columns = {
        name: ["mine"] * len(texts) for name in ("kept", "score", "size", "encoded")
    }
    documents_df = make_documents_df(
        spark, texts, source=sources, **conflicting_columns
    )
    data_dir = corpus(
        documents_df.union(documents_df.where("doc_id = 2")),
        [1] * len(good_texts) + [0] * len(bad_texts),
    )

    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {"spark.checkpoint.dir": str(tmp_path / "shared")}):
            result_df = corpus_pipeline.run(spark, data_dir)
    assert len(list(tmp_path.glob("shared/*/*"))) == 1
    rows = rows_of(
        result_df, "doc_id", Tokenizer(spark).decode("token_ids"), "round_trip"
    )
    assert all(
        id < len(good_texts) and text == good_texts[id] and round_trip
        for id, text, round_trip in rows
    )
    assert [id for id, _, _ in rows[:30]] == sorted([*range(10)] * 3)
    null_source_ids = [id for id, _, _ in rows[30:]]
    assert 80 <= len(null_source_ids) == len(set(null_source_ids)) < 110


def test_all_stages_handle_empty_input(spark, corpus):
    documents_df = make_documents_df(spark, []).withColumn(
        "n_chars", F.lit(0).cast("long")
    )
    data_dir = corpus(documents_df, [])
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result_df = stage(spark, documents_df, data_dir)
        assert result_df.dtypes == documents_df.dtypes and result_df.collect() == []
    assert corpus_pipeline.encode(spark, documents_df, data_dir).collect() == []


def test_missing_tokenizer_raises_before_reading_tables(spark, tmp_path, monkeypatch):
    monkeypatch.setenv("TOKENIZER_DIR", str(tmp_path))
    with pytest.raises(FileNotFoundError, match="no tokenizer file"):
        corpus_pipeline.run(spark, str(tmp_path))
