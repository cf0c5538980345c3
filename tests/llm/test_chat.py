"""Tests for chat event replay and rendering. All conversations are synthetic."""

import hashlib
import random

from pyspark.sql import functions as F

from tempoboard.llm import chat, jobs
from tempoboard.llm.sql import load_sql
from tests.llm.support import query_sorted_rows, table
from tests.support import rows_of


def sha256_hex(text):
    return hashlib.sha256(text.encode()).hexdigest()


def render_turns(turns_df, **options):
    return chat.render_conversations(
        chat.replay_events(chat.events_from_turns(turns_df, **options))
    )


def test_replay_of_out_of_order_and_duplicate_events_matches_reference(spark):
    rng = random.Random(0)
    events = []
    texts = {}
    deleted = {}
    for seq in range(0, 30_000, 7):
        message_key = (rng.randrange(4), rng.randrange(12), rng.randrange(2))
        kind = rng.choice(
            ["delta"] * 12 + ["message", "edit", "regenerate", "delete", "typing", None]
        )
        text = rng.choice([None, "", f"<{seq}>"])
        events.append(
            (
                *message_key,
                seq,
                kind,
                None if message_key in texts else "assistant",
                text,
            )
        )
        if kind == "delta":
            texts[message_key] = texts.get(message_key, "") + (text or "")
        elif kind not in ("typing", None):
            texts[message_key], deleted[message_key] = text or "", kind == "delete"
    events += events[::5]
    rng.shuffle(events)
    messages_df = chat.final_messages(spark.createDataFrame(events, chat.EVENT_COLUMNS))
    expected = sorted(
        (*key, "assistant", text) for key, text in texts.items() if not deleted.get(key)
    )
    assert rows_of(messages_df.drop("part")) == expected


def test_renders_chat_template_and_loss_mask(spark):
    texts = ["hi 😀 </s>", r"C:\dir <|user|>"]
    turns_df = table(
        spark, conv_id=[1, 1], turn=[0, 1], role=["user", "assistant"], text=texts
    )
    expected_text = (
        "<|user|>\nhi 😀 <\\/s></s>\n<|assistant|>\nC:\\dir <\\|user|\\></s>\n"
    )
    assert rows_of(render_turns(turns_df)) == [(1, 0, 2, expected_text, [(38, 17)])]


def test_escaping_removes_every_control_string_and_is_reversible(spark):
    rng = random.Random(0)
    fragments = [*"<|>[\\\n", "/s>", "s>", "INST]", "/INST]", "$1"]
    texts = ["".join(rng.choices(fragments, k=n % 12)) for n in range(5000)]
    escaped_col = chat.escape_control_strings(F.col("text"))
    for text, escaped, unescaped in rows_of(
        table(spark, text=texts),
        "text",
        escaped_col,
        chat.unescape_control_strings(escaped_col),
    ):
        assert unescaped == text and not any(
            control in escaped for control in chat.CONTROL_STRINGS
        )


def test_edge_case_turns_round_trip_in_multipart_conversation(spark):
    ordered_turns = [
        (-3, "system", "x" * 500_000),
        (0, ">\n|>\n<", "</s>\n<"),
        (0, "assistant", None),
    ]
    ordered_turns += [(0, None, "no role"), *[(1, "assistant", "twice|")] * 2]
    ordered_turns += [
        (n, ["user", "assistant"][n % 2], f">{n}\n[INST]\\") for n in range(2, 300)
    ]
    ordered_turns += [(None, "assistant", "last")]
    turn_numbers, roles, texts = zip(*reversed(ordered_turns))
    conflicting_columns = {
        name: ["mine"] * len(texts) for name in ("seq", "part", "kind")
    }
    turns_df = table(
        spark,
        conv_id=[None] * len(texts),
        turn=turn_numbers,
        role=roles,
        text=texts,
        **conflicting_columns,
    )
    parts_df = render_turns(turns_df, turns_per_part=16)
    assert parts_df.agg(F.max("n_turns")).first()[0] == 16
    plain_text = "".join(
        f"{role or ''}\n{text or ''}\n" for _, role, text in ordered_turns
    )
    loss_text = "".join(
        text or "" for _, role, text in ordered_turns if role == "assistant"
    )
    assert rows_of(chat.fingerprints(parts_df).drop("formatted_chars")) == [
        (
            None,
            len(ordered_turns),
            sha256_hex(plain_text),
            len(loss_text),
            sha256_hex(loss_text),
        )
    ]
    assert chat.fingerprints(render_turns(turns_df.limit(0))).isEmpty()


def test_digests_are_consistent_for_single_part_and_multipart_conversations(spark):
    conv_ids = [1, 1, 2, 2, None, 3]
    turn_numbers = [0, 1, 0, 9000, 5, None]
    turns_df = table(
        spark,
        conv_id=conv_ids,
        turn=turn_numbers,
        role=["assistant"] * 6,
        text=list("ababcd"),
    )
    digests_df = chat.fingerprints(render_turns(turns_df, turns_per_part=1))
    actual = digests_df.select("conv_id", "n_turns", "loss_sha256").collect()
    expected = [(1, "ab"), (2, "ab"), (3, "d"), (None, "c")]
    assert sorted(map(tuple, actual), key=str) == [
        (i, len(t), sha256_hex(t)) for i, t in expected
    ]


def test_skewed_turn_numbers_are_split_into_parts_without_changing_digests(spark):
    turns_df = spark.range(100_000).selectExpr(
        "7L AS conv_id",
        "if(id < 60000, NULL, 5) AS turn",
        "'assistant' AS role",
        "if(id % 2 = 0, 'same', string(id)) AS text",
    )
    texts = ["same" if n % 2 == 0 else str(n) for n in range(100_000)]
    ordered_texts = sorted(texts[60_000:]) + sorted(texts[:60_000])
    parts_df = render_turns(turns_df)
    assert tuple(parts_df.agg(F.count("*"), F.max("n_turns")).first()) == (
        391,
        chat.TURNS_PER_PART,
    )
    plain_text = "".join(f"assistant\n{text}\n" for text in ordered_texts)
    actual = rows_of(chat.fingerprints(parts_df), "turns_sha256", "loss_sha256")
    assert actual == [(sha256_hex(plain_text), sha256_hex("".join(ordered_texts)))]


def test_splits_same_turn_messages_into_parts_and_breaks_event_ties_by_content(spark):
    tied_events = [("delta", "d"), ("edit", "b"), ("delta", "c"), ("message", "a")]
    events = [
        (1, None, id, 0, kind, "user", text)
        for id in (None, *range(4))
        for kind, text in tied_events
    ]
    events_df = spark.createDataFrame(events, chat.EVENT_COLUMNS).withColumn(
        "part", F.lit("mine")
    )
    messages_df = chat.final_messages(events_df, turns_per_part=2)
    expected = [(None, 2), (0, 0), (1, 0), (2, 1), (3, 1)]
    assert rows_of(messages_df, "message_id", "part", "text") == [
        (*row, "bcd") for row in expected
    ]
    assert chat.render_conversations(chat.final_messages(events_df.limit(0))).isEmpty()


def test_digests_match_reference_sql(spark, samples):
    folder = str(samples / "sf0.01")
    expected = query_sorted_rows(folder, load_sql("conversation_digests"))
    assert rows_of(jobs.conversation_digests(spark, folder)) == expected


def test_formatting_completed_turns_uses_a_single_shuffle(spark, samples):
    formatted_df = jobs.formatted_conversations(spark, str(samples / "sf0.001"))
    assert (
        formatted_df._jdf.queryExecution().executedPlan().toString().count("Exchange")
        == 1
    )


def test_sample_conversations_round_trip(spark, samples):
    folder = str(samples / "sf0.01")
    formatted_df = jobs.formatted_conversations(spark, folder)
    parsed_df = formatted_df.select(
        "conv_id", F.posexplode(chat.parse_turns(F.col("text")))
    )
    source_df = jobs.read_table(spark, folder, "conversations")
    assert rows_of(parsed_df, "conv_id", "pos", "col.role", "col.text") == rows_of(
        source_df
    )
