"""Deployment-specific settings: key prefixes, branding and default timestamps."""

from dataclasses import dataclass

from tempoboard.rules import DAY

# Jobs never read the wall clock implicitly, which keeps runs reproducible. This default
# (2024-01-31 00:00 UTC) applies when a caller omits as_of; the CLI always requires it.
DEFAULT_AS_OF = 1706659200

# Default end time for jobs that consume the rating change feed, which extends past the snapshot.
DEFAULT_FEED_END = DEFAULT_AS_OF + 14 * DAY


@dataclass(frozen=True)
class Publishing:
    """Keys, channels and branding for publishing to the game server, website and moderators.

    Prefixes are prepended to keys verbatim, so they must include their separator.
    ``live_schema`` is the database schema whose id counters are published.
    """

    board_prefix: str = ""
    counter_prefix: str = ""
    site_prefix: str = ""
    country_list_key: str = "country_list"
    ban_channel: str = "ban"
    live_schema: str = "game"
    audit_actor: str = "system"
    notice_footer: str = "Automatic moderation"
    notice_thumbnail_url: str = "https://example.com/logo.png"


DEFAULT_PUBLISHING = Publishing()
