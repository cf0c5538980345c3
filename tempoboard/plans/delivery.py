"""Delivery of a cycle's published outputs to the live site's downstream systems.

Delivery is decoupled from the cycle, so a downstream outage causes no data loss: anything
undelivered is retried by the next delivery.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempoboard.operators import accounts, leaderboards
from tempoboard.operators.accounts import RULE_MANAGED_COLUMNS
from tempoboard.operators.restrictions import BAN_CHANNEL, NOTICE_CHANNEL
from tempoboard.operators.selections import union_by_name
from tempoboard.plans import cycle
from tempoboard.plans.exports import GAME_TABLES, ingest_export
from tempoboard.plans.maintenance import Prepared
from tempoboard.settings import DEFAULT_PUBLISHING, Publishing
from tempoboard.sinks import key_value
from tempoboard.sinks.database import LiveTable
from tempoboard.sinks.key_value import ConnectionFactory
from tempoboard.sinks.schemas import CACHE, COUNTRY_LIST, OUTBOX
from tempoboard.sources import DatabaseTables, Source, open_database
from tempoboard.sources.schemas import BOARDS, RAP_LOGS, USER_BADGES, USERS
from tempoboard.storage.scratch import materialize, scratch_scope
from tempoboard.storage.spec import TableSpec
from tempoboard.workspace import Workspace

# The leaderboard snapshot at the last delivery, and the entries still to be sent to the store.
DELIVERED_BOARDS = TableSpec("delivered_boards", BOARDS.ddl, BOARDS.key)
UNSENT_ENTRIES = TableSpec(
    "unsent_board_changes",
    "mode int, scope string, country string, user_id bigint",
    BOARDS.key,
)
DELIVERED_MESSAGES = TableSpec(
    "delivered_messages", "channel string, user_id bigint, deadline bigint", OUTBOX.key
)

PostNotice = Callable[[str], None]


def write_back(workspace: Workspace, database: DatabaseTables) -> None:
    """Apply the last cycle's account, badge and log changes to the live database.

    Accounts that the game has modified since the cycle read them are deferred to the next cycle.
    """
    as_of = workspace.progress(cycle.CYCLE_CHECKPOINT_KEY)

    def get_published_updates(users: DataFrame) -> DataFrame:
        outcome = F.struct("id", *RULE_MANAGED_COLUMNS).alias("outcome")
        updated_users_df = accounts.apply_account_rules(users, as_of).select(
            "*", outcome
        )
        return updated_users_df.join(
            workspace.users.select(outcome), "outcome", "left_semi"
        )

    # Write the log first: an updated account is no longer due, so with this order a failure
    # between the two writes can duplicate a log row but never lose one.
    is_current_cycle = F.col("datetime") == as_of
    cycle_logs_df = workspace.rap_logs.where(is_current_cycle).drop("id")
    existing_logs_df = database.rap_logs.where(is_current_cycle).drop("id")
    LiveTable(database, RAP_LOGS).insert(cycle_logs_df.subtract(existing_logs_df))
    LiveTable(database, USERS).update(RULE_MANAGED_COLUMNS, get_published_updates)
    revoked_badges_df = accounts.find_revoked_badges(
        database.user_badges, database.users, as_of
    )
    LiveTable(database, USER_BADGES).delete(revoked_badges_df)


def run_cycle_for_delivery(
    workspace: Workspace, as_of: int, publishing: Publishing, only_changes: bool = False
) -> Workspace:
    """Run a cycle and queue every leaderboard entry that its rules upsert or delete for delivery.

    This includes no-op upserts and deletes, so delivery also repairs a store that has lost data
    or was populated by another writer. If the store is known to be intact, set ``only_changes``
    to skip this work after the first delivery.
    """
    if only_changes and workspace.holds(DELIVERED_BOARDS):
        return cycle.maintain(workspace, as_of, publishing)
    with scratch_scope(workspace.spark):
        users = workspace.users
        ratings = workspace.user_stats
        eligibility_df = materialize(
            leaderboards.leaderboard_eligibility(users, ratings, as_of)
        )
        eviction_keys_df = leaderboards.get_eviction_keys(
            accounts.find_due_restrictions(users, as_of)
        )
        affected_entries_df = union_by_name(
            [leaderboards.compute_board_changes(eligibility_df), eviction_keys_df]
        )
        return cycle.maintain(
            workspace,
            as_of,
            publishing,
            last_step=lambda updated_workspace: updated_workspace.append(
                UNSENT_ENTRIES, affected_entries_df
            ),
            prepared=Prepared(eligibility=eligibility_df),
        )


def deliver_boards(
    workspace: Workspace, connect: ConnectionFactory, key_prefix: str = ""
) -> Workspace:
    """Send the current state of queued and changed leaderboard entries to the key-value store.

    The entry keys are persisted before sending. If sending fails, they remain queued for retry,
    even if the leaderboards have since reverted.
    """
    key_cols = list(BOARDS.key)
    delivered_df = (
        workspace.read(DELIVERED_BOARDS)
        if workspace.holds(DELIVERED_BOARDS)
        else workspace.source.boards
    )
    changes_df = leaderboards.diff_boards(delivered_df, workspace.boards)
    unsent_keys_df = (
        union_by_name([workspace.read(UNSENT_ENTRIES), changes_df])
        .select(key_cols)
        .distinct()
    )
    workspace = (
        workspace.replace(UNSENT_ENTRIES, unsent_keys_df)
        .replace(DELIVERED_BOARDS, workspace.boards)
        .publish()
    )
    entries_df = workspace.read(UNSENT_ENTRIES).join(workspace.boards, key_cols, "left")
    commands_df = leaderboards.build_board_commands(
        entries_df.withColumn("deleted", F.isnull("pp")), key_prefix
    )
    key_value.send_board_commands(key_value.batch_commands(commands_df), connect)
    return workspace.replace(
        UNSENT_ENTRIES, UNSENT_ENTRIES.empty(workspace.spark)
    ).publish()


def deliver_to_store(
    workspace: Workspace,
    connect: ConnectionFactory,
    publishing: Publishing = DEFAULT_PUBLISHING,
) -> Workspace:
    """Send the leaderboards, country list and cache to the key-value store. This is idempotent."""
    workspace = deliver_boards(workspace, connect, publishing.board_prefix)
    key_value.send_country_list(
        workspace.read(COUNTRY_LIST), publishing.country_list_key, connect
    )
    key_value.send_cache(workspace.read(CACHE), connect)
    return workspace


def deliver_messages(
    workspace: Workspace, channel: str, send: Callable[[DataFrame], None]
) -> Workspace:
    """Send a channel's undelivered outbox messages at least once; a retry may send duplicates."""
    queued_df = workspace.read(OUTBOX).where(F.col("channel") == channel)
    undelivered_df = queued_df.join(
        workspace.read(DELIVERED_MESSAGES), list(OUTBOX.key), "left_anti"
    )
    send(undelivered_df)
    return workspace.append(DELIVERED_MESSAGES, undelivered_df).publish()


def deliver(
    workspace: Workspace,
    connect: ConnectionFactory,
    post_notice: PostNotice,
    publishing: Publishing = DEFAULT_PUBLISHING,
) -> Workspace:
    """Sync the key-value store, publish ban events to it, and post the notices.

    Both callbacks run on the executors. ``post_notice`` receives the JSON body of a webhook request.
    """

    def publish_ban_events(events_df: DataFrame) -> None:
        key_value.send_events(events_df, publishing.ban_channel, connect)

    def post_notices(notices_df: DataFrame) -> None:
        notices_df.foreach(lambda notice: post_notice(notice.payload))

    workspace = deliver_to_store(workspace, connect, publishing)
    return deliver_messages(
        deliver_messages(workspace, BAN_CHANNEL, publish_ban_events),
        NOTICE_CHANNEL,
        post_notices,
    )


def repair_live_store(
    spark: SparkSession,
    data_dir: Source,
    *,
    out_dir: str,
    as_of: int,
    connect: ConnectionFactory,
    publishing: Publishing = DEFAULT_PUBLISHING,
) -> DataFrame:
    """Run the cycle on an export and reconcile the key-value store, regardless of its prior state."""
    workspace = ingest_export(Workspace.open(spark, data_dir, out_dir))
    workspace = deliver_to_store(
        run_cycle_for_delivery(workspace, as_of, publishing), connect, publishing
    )
    return cycle.list_published_outputs(workspace, publishing)


def sync_live_accounts(workspace: Workspace) -> Workspace:
    """Reload accounts, badges and log from a source that already has earlier cycles' changes."""
    for spec in (USERS, USER_BADGES, RAP_LOGS):
        workspace = workspace.replace(spec, workspace.source.read(spec))
    return workspace.flush()


def run_live_cycle(
    spark: SparkSession,
    data_dir: Source,
    *,
    out_dir: str,
    as_of: int,
    connect: ConnectionFactory,
    post_notice: PostNotice,
    publishing: Publishing = DEFAULT_PUBLISHING,
    only_changes: bool = False,
) -> DataFrame:
    """Run the cycle on the live database, write its changes back, and deliver its results.

    Each delivery also repairs the store's leaderboards, unless ``only_changes`` is set.
    """
    database = open_database(spark, data_dir).as_of_now()
    workspace = ingest_export(
        Workspace.open(spark, database, out_dir), changing=[], among=GAME_TABLES
    )
    workspace = run_cycle_for_delivery(
        sync_live_accounts(workspace), as_of, publishing, only_changes
    )
    write_back(workspace, database)
    return cycle.list_published_outputs(
        deliver(workspace, connect, post_notice, publishing), publishing
    )
