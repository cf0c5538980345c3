"""Schemas of the game's source tables. Timestamps are epoch seconds, with 0 for never or unset."""

from tempoboard.rules import VARIANTS
from tempoboard.storage.spec import TableSpec

USERS = TableSpec(
    "users",
    "id bigint, username string, country string, privileges bigint, whitelist int, "
    "donor_expire bigint, can_custom_badge int, frozen bigint, ban_datetime bigint, "
    "register_datetime bigint, latest_activity bigint",
    key=("id",),
)
USER_STATS = TableSpec(
    "user_stats",
    "user_id bigint, mode int, pp bigint, latest_pp_awarded bigint, playtime bigint",
    key=("user_id", "mode"),
)
USER_STATS_CHANGES = TableSpec(
    "user_stats_changes", f"change_seq bigint, {USER_STATS.ddl}, changed_at bigint"
)
SCORE_TABLES = {
    variant.rx: TableSpec(
        variant.table,
        "id bigint, userid bigint, beatmap_md5 string, play_mode int, completed int, "
        "pp double, time bigint, mods int, accuracy double",
        key=("id",),
    )
    for variant in VARIANTS
}
# Here `mode` is the play mode, not the combined mode of user_stats and boards.
SCORES_FIRST = TableSpec(
    "scores_first",
    "scoreid bigint, userid bigint, beatmap_md5 string, rx int, mode int",
    key=("beatmap_md5", "rx", "mode"),
)
BEATMAPS = TableSpec(
    "beatmaps",
    "beatmap_id bigint, beatmapset_id bigint, beatmap_md5 string, song_name string, ranked int",
    key=("beatmap_id",),
)
USER_BADGES = TableSpec("user_badges", "user_id bigint, badge int")
RAP_LOGS = TableSpec(
    "rap_logs",
    "id bigint, userid bigint, text string, datetime bigint, through string",
    key=("id",),
)
# Global entries have an empty country, but country entries can too, so `scope` disambiguates them.
BOARDS = TableSpec(
    "boards",
    "mode int, scope string, country string, user_id bigint, pp bigint",
    key=("mode", "scope", "country", "user_id"),
)
TABLE_SEQUENCES = TableSpec(
    "table_sequences",
    "table_schema string, table_name string, auto_increment bigint",
    key=("table_schema", "table_name"),
)

# Tables stored in the game's database.
DATABASE_TABLES = (
    USERS,
    USER_STATS,
    *SCORE_TABLES.values(),
    SCORES_FIRST,
    BEATMAPS,
    USER_BADGES,
    RAP_LOGS,
)
SOURCE_TABLES = (*DATABASE_TABLES, BOARDS, TABLE_SEQUENCES, USER_STATS_CHANGES)
