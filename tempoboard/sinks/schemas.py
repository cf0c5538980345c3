"""Schemas of the shared output tables, and the partition layouts used by streaming jobs."""

from tempoboard.sources.schemas import BOARDS, RAP_LOGS, USERS
from tempoboard.storage.spec import TableSpec

COUNTRY_LIST = TableSpec(
    "country_list", "country string, user_count bigint, position int", key=("country",)
)
CACHE = TableSpec("cache", "cache_key string, cache_value string", key=("cache_key",))
OUTBOX = TableSpec(
    "outbox",
    "channel string, user_id bigint, deadline bigint, message string, payload string",
    key=("channel", "user_id", "deadline"),
)

# Incremental jobs partition a table into blocks and rewrite only the affected ones. A block spans
# 65,536 users, about a million log rows, or about twelve days.
USER_BLOCK_BITS, TIME_BLOCK_BITS = 16, 20
# Active users are spread across the id range, so a batch touches most blocks and each directory
# adds overhead. Cap the block count at the number of paths Spark lists without launching a job.
USER_BLOCK_COUNT = 32
BOARD_BLOCKS = BOARDS.in_blocks("user_id", USER_BLOCK_BITS, USER_BLOCK_COUNT)
USER_BLOCKS = USERS.in_blocks("id", USER_BLOCK_BITS, USER_BLOCK_COUNT)
LOG_BLOCKS = RAP_LOGS.in_blocks("id", 20)
OUTBOX_BLOCKS = OUTBOX.in_blocks("deadline", TIME_BLOCK_BITS)
