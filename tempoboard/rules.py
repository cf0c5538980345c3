"""Game constants: bitmasks, status codes, durations, rule variants and modes."""

from typing import NamedTuple

# Bitmasks for users.privileges. An account without PUBLIC is restricted.
PUBLIC = 1
NORMAL = 2
SUPPORTER = 4
PREMIUM = 8388608

# Sentinel values of users.frozen; any other value is a deadline.
NOT_FROZEN = 0
FROZEN_WITHOUT_DEADLINE = 1

# Ids of the badges granted with supporter status.
SUPPORTER_BADGES = (36, 59)

# Values of beatmaps.ranked for which a beatmap awards pp.
RANKED = 2
APPROVED = 3

# Values of `completed`: a passed play, and a passed play that also counts toward the rating.
PASSED = 2
COUNTING = 3

UNKNOWN_COUNTRY = "XX"

# Values of boards.scope.
GLOBAL_SCOPE = "global"
COUNTRY_SCOPE = "country"

# Durations in seconds.
HALF_HOUR = 1800
DAY = 86400
WEEK = 7 * DAY
YEAR = 365 * DAY
REFRESH_INTERVAL = HALF_HOUR
INACTIVITY_LIMIT = 60 * DAY

# Maximum number of entries in each feed and top-N list.
TOP_N = 10

# Text and formatting of the log entry and moderator notice for an automatic restriction.
RESTRICTION_TEXT = "has been automatically restricted due to a pending freeze."
NOTICE_COLOR = 0x542CB8
NOTICE_FIELD_NAME = "** **"

# Names of play modes 0 to 3.
PLAY_MODE_NAMES = ("std", "taiko", "ctb", "mania")


class Variant(NamedTuple):
    """A rule variant. Each has its own score table, id range and leaderboards."""

    rx: int
    table: str
    board: str
    whitelist_mask: int
    id_offset: int
    high_pp: tuple[int, ...]


# Vanilla, relax and autopilot. `high_pp` holds the minimum pp of a high-pp play for each play
# mode that the variant supports.
VARIANTS = (
    Variant(0, "scores", "leaderboard", 1, 500_000_000, (700, 700, 700, 600)),
    Variant(1, "scores_relax", "relaxboard", 2, 0, (1300, 800, 700)),
    Variant(2, "scores_ap", "autoboard", 2, 6_148_914_691_236_517_204, (500,)),
)


class Mode(NamedTuple):
    """A combination of play mode and rule variant, numbered as in user_stats and boards."""

    number: int
    board_key: str
    high_pp: int


MODES_PER_VARIANT = len(PLAY_MODE_NAMES)

MODES = tuple(
    Mode(
        number=play_mode + MODES_PER_VARIANT * variant.rx,
        board_key=f"{variant.board}:{PLAY_MODE_NAMES[play_mode]}",
        high_pp=high_pp,
    )
    for variant in VARIANTS
    for play_mode, high_pp in enumerate(variant.high_pp)
)
