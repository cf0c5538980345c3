"""Build the audit row, ban event and moderator notice for each automatic restriction.

``restrictions`` is the result of ``accounts.find_due_restrictions``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tempoboard.operators.ordering import with_rank
from tempoboard.rules import NOTICE_COLOR, NOTICE_FIELD_NAME, RESTRICTION_TEXT
from tempoboard.settings import Publishing

BAN_CHANNEL, NOTICE_CHANNEL = "ban", "notice"


def build_audit_rows(
    rap_logs: DataFrame, restrictions: DataFrame, as_of: int, actor: str
) -> DataFrame:
    """Build audit log rows, assigning consecutive ids after the log's maximum in user id order."""
    max_id = rap_logs.agg(F.zeroifnull(F.max("id"))).scalar()
    return with_rank(restrictions.select("id"), [], ["id"]).select(
        (max_id + F.col("rank")).alias("id"),
        F.col("id").alias("userid"),
        F.lit(RESTRICTION_TEXT).alias("text"),
        F.lit(as_of).cast("long").alias("datetime"),
        F.lit(actor).alias("through"),
    )


def notice_text() -> Column:
    """Return the moderator notice text for the user in the ``username`` column."""
    return F.concat(F.coalesce("username", F.lit("")), F.lit(f" {RESTRICTION_TEXT}"))


def build_ban_events(restrictions: DataFrame) -> DataFrame:
    """Build outbox rows that tell the game server which users to disconnect."""
    user_id = F.col("id").cast("string")
    return _build_outbox_rows(restrictions, BAN_CHANNEL, user_id, user_id)


def build_restriction_notices(
    restrictions: DataFrame, publishing: Publishing
) -> DataFrame:
    """Build outbox rows for the moderator chat, each with a JSON webhook payload."""
    field = F.struct(
        F.lit(NOTICE_FIELD_NAME).alias("name"), notice_text().alias("value")
    )
    embed = F.struct(
        F.lit(NOTICE_COLOR).alias("color"),
        F.array(field).alias("fields"),
        F.struct(F.lit(publishing.notice_footer).alias("text")).alias("footer"),
        F.struct(F.lit(publishing.notice_thumbnail_url).alias("url")).alias(
            "thumbnail"
        ),
    )
    payload = F.to_json(F.struct(F.array(embed).alias("embeds")))
    return _build_outbox_rows(restrictions, NOTICE_CHANNEL, notice_text(), payload)


def build_restriction_messages(
    restrictions: DataFrame, publishing: Publishing
) -> DataFrame:
    """Build the ban event and notice outbox rows for each restriction."""
    return build_ban_events(restrictions).unionByName(
        build_restriction_notices(restrictions, publishing)
    )


def _build_outbox_rows(
    restrictions: DataFrame, channel: str, message: Column, payload: Column
) -> DataFrame:
    return restrictions.select(
        F.lit(channel).alias("channel"),
        F.col("id").alias("user_id"),
        "deadline",
        message.alias("message"),
        payload.alias("payload"),
    )
