"""Test helpers for generating synthetic prose, low-quality text and document DataFrames."""

import random
import re

import duckdb
import pyarrow as pa

# Syllables for each synthetic language.
SYLLABLES = {
    "north": "th er an wh ing ou st ea ly nd".split(),
    "south": "que ción os ña ll ado ez ja bo mi".split(),
    "east": "ст ов на ко ра ли ен по ть жи".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c",
    "one",
    "12 34",
    "a\x00b",
    "😀 😀",
    "x\u00a0y\u2003z\x85w\x1c",
]


def prose(seed, words=80, language="north"):
    rng = random.Random(seed)
    tokens = [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(words)
    ]
    return " ".join(tokens)


def junk(seed, words=80):
    """Generate low-quality text: all caps, symbol-heavy, or a single repeated word."""
    tokens = prose(seed, words).split()
    variants = [
        [w.upper() + "!!" for w in tokens],
        [w + "###" for w in tokens],
        tokens[:1] * words,
    ]
    return " ".join(variants[seed % 3])


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def table(spark, **columns):
    """Build a DataFrame from lists. All-null columns are long for ids and labels, else string."""
    arrays = {name: pa.array(list(values)) for name, values in columns.items()}
    for name, values in arrays.items():
        if pa.types.is_null(values.type):
            arrays[name] = values.cast(
                "int64" if name.endswith(("_id", "label")) else "string"
            )
    return spark.createDataFrame(pa.table(arrays))


def make_documents_df(spark, texts, **columns):
    count = len(texts)
    defaults = {
        "doc_id": range(count),
        "text": texts,
        "lang": ["en"] * count,
        "source": ["web"] * count,
    }
    return table(spark, **(defaults | columns))


def query_sorted_rows(folder, sql):
    connection = duckdb.connect()
    for name in ("documents", "embeddings", "pages", "conversations"):
        connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
    return connection.sql(f"FROM ({sql}) ORDER BY ALL").fetchall()
