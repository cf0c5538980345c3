"""Account rules: supporter expiry, and restriction once a freeze deadline is reached."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tempoboard import rules
from tempoboard.functions.accounts import (
    is_freeze_due,
    has_freeze_deadline,
    has_mask,
    is_public,
    is_supporter,
    is_support_expired,
    clear_mask,
)
from tempoboard.operators.leaderboards import is_rated
from tempoboard.operators.selections import (
    select_players,
    select_public_players,
    union_by_name,
)

# The columns of the users table that the rules may change.
RULE_MANAGED_COLUMNS = ("privileges", "can_custom_badge", "frozen", "ban_datetime")

# The mode reported for warnings that apply to the whole account.
ANY_MODE = -1


def _update_where(
    df: DataFrame, condition: Column, **values: Column | int
) -> DataFrame:
    """Update rows like SQL UPDATE, evaluating the condition and all values on the original row."""
    return df.withColumns(
        {
            name: F.when(condition, value).otherwise(F.col(name))
            for name, value in values.items()
        }
    )


def expire_supporters(users: DataFrame, as_of: int) -> DataFrame:
    """Revoke expired supporters' supporter and premium privileges, skipping premium-only users."""
    is_expired = is_supporter() & is_support_expired(as_of)
    perks_mask = rules.SUPPORTER | rules.PREMIUM
    return _update_where(
        users, is_expired, privileges=clear_mask("privileges", perks_mask)
    )


def sync_custom_badge_flag(users: DataFrame, as_of: int) -> DataFrame:
    """Enable custom badges before the expiry date and disable them afterwards."""
    should_sync = F.col("donor_expire") != as_of
    return _update_where(
        users, should_sync, can_custom_badge=(~is_support_expired(as_of)).cast("int")
    )


def _is_supporter_badge() -> Column:
    return F.col("badge").isin(*rules.SUPPORTER_BADGES)


def _join_revoked_badges(
    user_badges: DataFrame, users: DataFrame, as_of: int, how: str
) -> DataFrame:
    expired_users = select_players(
        users.where(is_support_expired(as_of)), key="expired_id"
    )
    is_revoked = (F.col("user_id") == F.col("expired_id")) & _is_supporter_badge()
    return user_badges.join(expired_users, is_revoked, how)


def find_revoked_badges(
    user_badges: DataFrame, users: DataFrame, as_of: int
) -> DataFrame:
    """Return the supporter badges of users whose support has expired."""
    return _join_revoked_badges(user_badges, users, as_of, "left_semi")


def revoke_supporter_badges(
    user_badges: DataFrame, users: DataFrame, as_of: int
) -> DataFrame:
    """Drop the badges matched by ``find_revoked_badges``, keeping other duplicates and orphans."""
    return _join_revoked_badges(user_badges, users, as_of, "left_anti")


def find_due_restrictions(users: DataFrame, as_of: int) -> DataFrame:
    """Return users whose freeze ``deadline`` has been reached, even if already restricted."""
    due_users = users.where(is_freeze_due(as_of))
    return due_users.select(
        "id", "username", "country", F.col("frozen").alias("deadline")
    )


def restrict_frozen_users(users: DataFrame, as_of: int) -> DataFrame:
    """Restrict users whose freeze is due, clearing the deadline so it is enforced only once."""
    return _update_where(
        users,
        is_freeze_due(as_of),
        privileges=clear_mask("privileges", rules.PUBLIC),
        frozen=rules.NOT_FROZEN,
        ban_datetime=as_of,
    )


def apply_account_rules(users: DataFrame, as_of: int) -> DataFrame:
    """Apply all of a maintenance cycle's updates to the users table."""
    updated_users = sync_custom_badge_flag(expire_supporters(users, as_of), as_of)
    return restrict_frozen_users(updated_users, as_of)


def merge_export(
    stored_users: DataFrame,
    previous_export: DataFrame,
    new_export: DataFrame,
    enforced_freezes: DataFrame,
) -> DataFrame:
    """Three-way merge a new users export, preserving the rules' changes to ``stored_users``.

    Values unchanged since the previous export keep their stored state; all others come from the
    new export. The public mask is merged separately, so a change to other privileges does not
    lift a restriction. A re-exported freeze is cleared if its ``user_id`` and ``deadline`` are
    in ``enforced_freezes``.
    """
    snapshots = [
        df.select("id", F.struct("*").alias(name))
        for name, df in (("stored", stored_users), ("last", previous_export))
    ]
    ended_freezes = enforced_freezes.selectExpr(
        "user_id AS id", "deadline AS frozen", "true AS is_over"
    ).distinct()
    was_restricted = has_mask("last.privileges", rules.PUBLIC) & ~has_mask(
        "stored.privileges", rules.PUBLIC
    )
    overrides = {
        "privileges": F.when(was_restricted, clear_mask("privileges", rules.PUBLIC)),
        "frozen": F.when(F.col("is_over"), rules.NOT_FROZEN),
    }

    def merge_column(name: str) -> Column:
        is_unchanged = F.col("stored").isNotNull() & F.col(name).eqNullSafe(
            F.col("last")[name]
        )
        new_value = (
            overrides[name].otherwise(F.col(name)) if name in overrides else F.col(name)
        )
        return (
            F.when(is_unchanged, F.col("stored")[name]).otherwise(new_value).alias(name)
        )

    return (
        new_export.join(snapshots[0].join(snapshots[1], "id"), "id", "left")
        .join(ended_freezes, ["id", "frozen"], "left")
        .select(*map(merge_column, new_export.columns))
    )


def find_upcoming_expiries(
    users: DataFrame, user_stats: DataFrame, as_of: int, horizon: int = rules.WEEK
) -> DataFrame:
    """Return the rule actions due within ``horizon`` seconds, with their user and due time."""

    def select_upcoming(
        df: DataFrame, kind: str, time_column: str, delay: int
    ) -> DataFrame:
        is_upcoming = F.col(time_column).between(
            as_of - delay + 1, as_of - delay + horizon
        )
        due_at = (F.col(time_column) + delay).alias("due_at")
        return df.where(is_upcoming).select(
            "user_id", F.lit(kind).alias("kind"), "mode", due_at
        )

    accounts = users.withColumns({"user_id": F.col("id"), "mode": F.lit(ANY_MODE)})
    public_players = select_public_players(users, key="user_id")
    ratings = user_stats.where(is_rated()).join(public_players, "user_id", "left_semi")
    return union_by_name(
        [
            select_upcoming(
                accounts.where(is_supporter()), "supporter_ends", "donor_expire", 1
            ),
            select_upcoming(
                accounts.where(has_freeze_deadline()), "freeze_due", "frozen", 0
            ),
            select_upcoming(
                ratings, "leaves_board", "latest_pp_awarded", rules.INACTIVITY_LIMIT
            ),
        ]
    )


def audit_account_flags(
    users: DataFrame, user_badges: DataFrame, as_of: int
) -> DataFrame:
    """Return one ``finding`` per account inconsistency that the rules will never resolve.

    The rules never grant privileges or badges, revoke privileges only from supporters, and
    ignore perks without an expiry date. The remaining cases need manual review.
    """
    badge_counts = user_badges.where(_is_supporter_badge()).groupBy("user_id").count()
    has_paid = F.col("donor_expire") > as_of
    is_premium = has_mask("privileges", rules.PREMIUM)
    never_paid = F.col("donor_expire").isNull() & ~is_supporter().eqNullSafe(True)
    checks = {
        "premium_after_expiry": is_premium
        & ~is_supporter()
        & is_support_expired(as_of),
        "supporter_without_expiry": is_supporter() & F.col("donor_expire").isNull(),
        "premium_without_expiry": never_paid & is_premium,
        "badge_without_expiry": never_paid & F.col("count").isNotNull(),
        "custom_badge_without_expiry": never_paid & (F.col("can_custom_badge") != 0),
        "paid_without_privileges": has_paid & ~is_supporter(),
        "paid_without_badge": has_paid & F.col("count").isNull(),
        "frozen_without_deadline": is_public()
        & (F.col("frozen") == rules.FROZEN_WITHOUT_DEADLINE),
        "privileges_missing": F.col("privileges").isNull(),
    }
    findings = F.array(
        *[F.when(condition, finding) for finding, condition in checks.items()]
    )
    return (
        users.withColumnRenamed("id", "user_id")
        .join(badge_counts, "user_id", "left")
        .select("user_id", F.explode(findings).alias("finding"))
        .dropna()
    )
