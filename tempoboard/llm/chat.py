"""Convert chat logs to training text using only built-in Spark SQL functions.

A log contains events rather than messages: streamed answer deltas, edited questions and
regenerated answers. ``final_messages`` replays the events, ``render_conversations`` formats the
messages with a loss mask, and ``parse_turns`` and ``extract_loss_text`` parse that output.

Conversations are split into parts of ``turns_per_part`` messages by position, regardless of turn
numbering. This mitigates skew: even a conversation that makes up much of the log is distributed
across the cluster. A typical conversation fits in a single part.
"""

import re
from collections import defaultdict

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tempoboard.llm.columns import bind_once, text_or_empty
from tempoboard.operators.ordering import with_rank
from tempoboard.operators.skew import join_lookup
from tempoboard.storage.scratch import leaves_only_result, materialize

EVENT_COLUMNS = "conv_id long, turn long, message_id long, seq long, kind string, role string, text string"
# A delta appends its text, a delete removes the message, and the other kinds replace its text.
MESSAGE = "message"
DELTA = "delta"
EDIT = "edit"
REGENERATE = "regenerate"
DELETE = "delete"

# Chat template for one turn:  <|role|>\ntext</s>\n
_ROLE_OPENS = "<|"
_ROLE_CLOSES = "|>\n"
_TURN_ENDS = "</s>\n"
# Markers of this and other common templates, which a tokenizer may treat as special tokens.
CONTROL_STRINGS = ("<|", "|>", "</s>", "<s>", "[INST]", "[/INST]")

TURNS_PER_PART = 256
_EVENTS_PER_CHUNK = 1024
_MESSAGE_KEY = ["conv_id", "turn", "message_id"]


def _with_part_index(
    df: DataFrame, order_by: list[Column], turns_per_part: int
) -> DataFrame:
    """Add the ``part`` column, sorting only the conversations that span multiple parts."""
    # Wrap the id in a struct to make the join null-safe.
    keyed = df.withColumn("conversation", F.struct("conv_id"))
    sizes = keyed.groupBy("conversation").count()
    multi_part_keys = materialize(
        sizes.where(F.col("count") > turns_per_part).select("conversation")
    )
    # Always zero. Catalyst would constant-fold a literal and lose track of the partitioning on it.
    first_part = (F.xxhash64("conv_id") % 1).alias("part")
    if multi_part_keys.isEmpty():
        return df.select("*", first_part)
    keyed = keyed.withColumn("lot", F.xxhash64(*df.columns))
    single_part, multi_part = (
        join_lookup(keyed, multi_part_keys, ["conversation"], how, spread_by="lot")
        for how in ("left_anti", "left_semi")
    )
    # Tied rows are identical, so an arbitrary tiebreaker does not change the rendered text.
    with_tiebreaker = multi_part.withColumn("copy", F.monotonically_increasing_id())
    ranked = with_rank(with_tiebreaker, ["conversation"], [*order_by, "copy"])
    part = F.expr(f"(rank - 1) div {turns_per_part}")
    return single_part.select(*df.columns, first_part).union(
        ranked.select(*df.columns, part)
    )


def _nulls_last(*columns: str) -> list[Column]:
    return [key for name in columns for key in (F.isnull(name), F.col(name))]


@leaves_only_result
def events_from_turns(
    turns: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Convert completed turns (``conv_id``, ``turn``, ``role``, ``text``) to an event log.

    Each row becomes a separate message, and other columns are ignored. Rows with the same turn are
    ordered by role and text. The result is partitioned by ``conv_id`` and ``part``, so
    ``replay_events`` and ``render_conversations`` need no further shuffle.
    """
    order_by = [*_nulls_last("turn", "role"), text_or_empty("text")]
    row_number = F.row_number().over(
        Window.partitionBy("conv_id", "part").orderBy(*order_by)
    )
    turns = turns.select("conv_id", "turn", "role", "text")
    return _with_part_index(turns, order_by, turns_per_part).select(
        "conv_id",
        "turn",
        row_number.cast("long").alias("message_id"),
        F.lit(0).cast("long").alias("seq"),
        F.lit(MESSAGE).alias("kind"),
        "role",
        "text",
        "part",
    )


@leaves_only_result
def final_messages(
    events: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Replay a log with schema ``EVENT_COLUMNS`` into each message's final ``role`` and ``text``.

    A message is keyed by ``conv_id``, ``turn`` and ``message_id``, any of which may be null. Its
    events are applied in ``seq`` order, nulls first, with ties broken by content. Duplicate events
    are applied once, and events of an unknown kind are ignored. Null text is treated as empty, and
    the last non-null role is used. Each message is also assigned a ``part``. Other columns are
    ignored, and an empty log produces no messages.
    """
    messages = materialize(
        _merge_chunks_into_messages(
            _fold_event_chunks(events, _MESSAGE_KEY), _MESSAGE_KEY
        )
    )
    return _with_part_index(messages, _nulls_last("turn", "message_id"), turns_per_part)


def replay_events(events: DataFrame) -> DataFrame:
    """Replay a log that already has a ``part`` column; otherwise like ``final_messages``."""
    key_cols = [*_MESSAGE_KEY, "part"]
    return _merge_chunks_into_messages(
        _fold_event_chunks(events, key_cols).repartition("conv_id", "part"), key_cols
    )


def _fold_event_chunks(events: DataFrame, key_cols: list[str]) -> DataFrame:
    """Pre-aggregate events in chunks, so that no task collects a message's entire history."""
    kind = F.col("kind")
    change = F.struct(
        "seq",
        (kind == DELTA).alias("appends"),
        (kind == DELETE).alias("deleted"),
        "role",
        text_or_empty("text").alias("text"),
    )
    return (
        events.where(kind.isin(MESSAGE, DELTA, EDIT, REGENERATE, DELETE))
        .groupBy(*key_cols, F.floor(F.col("seq") / _EVENTS_PER_CHUNK))
        .agg(_fold_changes(F.collect_set(change)).alias("run"))
    )


def _merge_chunks_into_messages(chunks: DataFrame, key_cols: list[str]) -> DataFrame:
    return (
        chunks.groupBy(*key_cols)
        .agg(_fold_changes(F.collect_list("run")).alias("state"))
        .where(~F.col("state.deleted"))
        .select(*key_cols, "state.role", "state.text")
    )


def _fold_changes(changes: Column) -> Column:
    """Merge an array of changes into a single change equivalent to applying them in order."""

    def fold(sorted_changes: Column) -> Column:
        reset_positions = F.transform(
            sorted_changes, lambda change, i: F.when(~change["appends"], i + 1)
        )
        effective_changes = F.slice(
            sorted_changes,
            F.coalesce(F.array_max(reset_positions), F.lit(1)),
            F.size(sorted_changes),
        )
        role = F.try_element_at(F.array_compact(sorted_changes["role"]), F.lit(-1))
        return bind_once(
            effective_changes,
            lambda effective: effective[0]
            .withField("role", role)
            .withField("text", F.concat_ws("", effective["text"])),
        )

    return bind_once(F.sort_array(changes), fold)


def _escape_pattern(marker: str) -> str:
    """Build a regex for a control string's first character plus ``marker``, at any escape depth."""
    suffixes_by_prefix = defaultdict(list)
    for control in CONTROL_STRINGS:
        suffixes_by_prefix[re.escape(control[0])].append(re.escape(control[1:]))
    return "|".join(
        rf"{prefix}{marker}(?=\\*+(?:{'|'.join(suffixes)}))"
        for prefix, suffixes in suffixes_by_prefix.items()
    )


def escape_control_strings(text: Column) -> Column:
    r"""Escape control strings with a backslash: ``</s>`` to ``<\/s>``, ``<\/s>`` to ``<\\/s>``.

    All other text, including other backslashes, is unchanged.
    """
    return F.regexp_replace(text, _escape_pattern(""), r"$0\\")


def unescape_control_strings(text: Column) -> Column:
    """Reverse ``escape_control_strings``."""
    pattern = _escape_pattern(r"\\")
    return F.regexp_replace(text, rf"(?={pattern})(.)\\", "$1")


def render_conversations(
    messages: DataFrame, loss_roles: tuple[str, ...] = ("assistant",)
) -> DataFrame:
    """Apply the chat template to ``final_messages`` output, one row per ``conv_id`` and ``part``.

    ``text`` contains the part's ``n_turns`` turns ordered by turn and message id, nulls last. A
    null role is rendered as empty. ``loss_spans`` holds the ``start`` (zero-based, in code points)
    and ``length`` of each message body whose role is in ``loss_roles``.
    """
    header = F.concat(
        F.lit(_ROLE_OPENS),
        escape_control_strings(text_or_empty("role")),
        F.lit(_ROLE_CLOSES),
    )
    sort_key = F.struct(*_nulls_last("turn", "message_id"))
    turns = messages.select(
        "conv_id",
        "part",
        sort_key.alias("order"),
        header.alias("head"),
        escape_control_strings(F.col("text")).alias("body"),
        F.col("role").isin(*loss_roles).alias("learns"),
    )
    rendered_turn = F.concat("head", "body", F.lit(_TURN_ENDS))
    window = Window.partitionBy("conv_id", "part").orderBy("order")
    offset = F.sum(F.length(rendered_turn)).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    span = F.struct(
        (F.zeroifnull(offset) + F.length("head")).cast("int").alias("start"),
        F.length("body").alias("length"),
    )
    sorted_turns = F.sort_array(
        F.collect_list(F.struct("order", rendered_turn.alias("written")))
    )
    loss_spans = F.sort_array(F.collect_list(F.when(F.col("learns"), F.col("span"))))
    return (
        turns.withColumn("span", span)
        .groupBy("conv_id", "part")
        .agg(
            F.count("*").alias("n_turns"),
            F.concat_ws("", sorted_turns["written"]).alias("text"),
            loss_spans.alias("loss_spans"),
        )
    )


def parse_turns(text: Column) -> Column:
    """Parse rendered text into an array of ``role`` and ``text`` structs, one per turn."""

    def parse_turn(rendered_turn: Column) -> Column:
        fields = F.split(
            F.substr(rendered_turn, F.lit(len(_ROLE_OPENS) + 1)),
            re.escape(_ROLE_CLOSES),
            2,
        )
        return F.struct(
            unescape_control_strings(fields[0]).alias("role"),
            unescape_control_strings(fields[1]).alias("text"),
        )

    turns = F.filter(F.split(text, re.escape(_TURN_ENDS)), lambda turn: turn != "")
    return F.transform(turns, parse_turn)


def extract_loss_text(text: Column, loss_spans: Column) -> Column:
    """Return the text covered by the loss mask, unescaped and concatenated."""
    span_texts = F.transform(
        loss_spans,
        lambda span: unescape_control_strings(
            F.substr(text, span["start"] + 1, span["length"])
        ),
    )
    return F.concat_ws("", span_texts)


@leaves_only_result
def fingerprints(rendered: DataFrame) -> DataFrame:
    r"""Compute per-conversation counts and checksums to audit ``render_conversations`` output.

    ``turns_sha256`` covers ``role \n text \n`` of every turn, and ``loss_sha256`` covers the text
    in the loss mask. Single-part conversations are hashed without regrouping. SHA-256 cannot be
    merged from partial results, so the parts of a longer conversation are collected into one
    value, which Spark limits to 2 GB.
    """
    # Wrap the id in a struct to make the join null-safe.
    keyed = materialize(
        rendered.select(
            F.struct("conv_id").alias("conversation"), "part", "text", "loss_spans"
        )
    )
    sizes = keyed.groupBy("conversation").count()
    multi_part_keys = materialize(
        sizes.where(F.col("count") > 1).select("conversation")
    )
    single_part, multi_part = (
        join_lookup(keyed, multi_part_keys, ["conversation"], how, spread_by="part")
        for how in ("left_anti", "left_semi")
    )
    turns = F.transform(
        parse_turns(F.col("text")),
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    loss_text = extract_loss_text(F.col("text"), F.col("loss_spans"))
    part = F.struct("part", turns.alias("turns"), loss_text.alias("loss"))
    merged = multi_part.groupBy("conversation").agg(
        F.sort_array(F.collect_list(part)).alias("parts"),
        F.sum(F.length("text")).alias("formatted_chars"),
    )
    conversations = merged.union(
        single_part.select("conversation", F.array(part), F.length("text"))
    )
    all_turns = F.flatten("parts.turns")
    all_loss_text = F.concat_ws("", "parts.loss")
    return conversations.select(
        "conversation.conv_id",
        F.size(all_turns).cast("long").alias("n_turns"),
        F.sha2(F.concat_ws("", all_turns), 256).alias("turns_sha256"),
        F.length(all_loss_text).cast("long").alias("loss_chars"),
        F.sha2(all_loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
    )
