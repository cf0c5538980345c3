"""Synthetic tables covering the edge cases that the schemas allow.

The data is skewed: one user, one beatmap, one rating and one duplicated play each account for a
large share of their table. Values sit on rule boundaries, ties are common, and nullable columns
contain occasional nulls.
"""

from random import Random

from tempoboard.rules import VARIANTS
from tests import support
from tests.support import DAY, T, WEEK

_USERS, _MAPS = 90, 30
_NAMES = [
    "",
    "plain",
    'quote"s',
    "back\\slash",
    "tab\tand\nline",
    "Zoë 🎵",
    "null",
    " padded ",
]
_COUNTRIES = ["US"] * 6 + [
    "us",
    "DE",
    "De",
    "JP",
    "XX",
    "xx",
    "",
    " D",
    "USA",
    "É",
    "é",
]
_TIME_OFFSETS = [
    0,
    1800,
    3600,
    DAY,
    WEEK,
    2 * WEEK,
    46 * DAY,
    53 * DAY,
    60 * DAY,
    200 * DAY,
    -1800,
]
_PP_VALUES = [
    0.0,
    10.5,
    499.99,
    500.0,
    600.0,
    699.6,
    700.0,
    700.5,
    701.5,
    800.0,
    1300.0,
    1500.25,
]


def generate_edge_case_tables(seed=7):
    rng = Random(seed)
    choice = rng.choice

    def skewed_key(num_keys):
        """Return hot key 1 a third of the time, else a random key, including two orphan keys."""
        return 1 if rng.random() < 1 / 3 else rng.randint(1, num_keys + 2)

    def random_timestamp():
        return (
            T - choice(_TIME_OFFSETS) + choice([-1, 0, 0, 1, -rng.randrange(3 * DAY)])
        )

    def inject_nulls(row, *non_nullable):
        return {
            k: v if k in non_nullable or rng.random() > 0.03 else None
            for k, v in row.items()
        }

    def random_user(id):
        fields = {
            "username": choice(_NAMES),
            "country": choice(_COUNTRIES),
            "privileges": choice(
                [3] * 6 + [0, 1, 2, 7, 8388611, 8388615, (1 << 33) + 7]
            ),
            "whitelist": rng.randrange(4),
            "donor_expire": choice(
                [0, T - 1, T, T + 1, T + 1800, T + WEEK - 1, T + WEEK]
            ),
            "can_custom_badge": rng.randrange(2),
            "frozen": choice([0] * 14 + [1, -1, 2, T, T + 1, T + 3600, T + WEEK]),
            "ban_datetime": choice([0, T - WEEK]),
            "register_datetime": choice(
                [0, random_timestamp(), random_timestamp(), T - 300 * DAY]
            ),
        }
        return inject_nulls(support.user(id, **fields), "id")

    def random_stats():
        pp = choice([0, 50, 50, 50, rng.randrange(1, 99)])
        return inject_nulls(
            {
                "pp": pp,
                "latest_pp_awarded": random_timestamp(),
                "playtime": rng.randrange(10**7),
            }
        )

    def generate_plays(id_offset, count):
        ids = [
            *range(1, 9),
            *range(id_offset + 9, id_offset + 2 * count),
            id_offset + 2**26,
        ]
        duplicate_play = support.play(0, pp=1300.0)
        for id in rng.sample(ids[:-1], count) + ids[-1:]:
            fields = {
                "play_mode": choice([0] * 8 + [1, 2, 3, 4, -1]),
                "completed": choice([3, 3, 3, 3, 2, 1, 0]),
                "pp": choice([choice(_PP_VALUES), round(rng.uniform(0, 1600), 1)]),
                "time": choice([random_timestamp()] * 20 + [0, -5]),
                "mods": choice([0, 8, 64]),
                "accuracy": choice([100.0, 97.25, 60.5]),
            }
            random_play = inject_nulls(
                support.play(id, skewed_key(_USERS), skewed_key(_MAPS), **fields), "id"
            )
            yield choice(
                [random_play] * 4
                + [duplicate_play | {"id": id, "userid": skewed_key(12)}]
            )

    scores = {
        v.table: list(generate_plays(v.id_offset, 600 // (v.rx + 1))) for v in VARIANTS
    }
    rating_keys = [
        (id, mode) for id in range(1, _USERS + 3) for mode in (0, 3, 4, 7, 8)
    ]
    changes = [
        support.make_rating_change(
            seq, skewed_key(20), mode=choice([0, 0, 0, 4, 7]), **random_stats()
        )
        | {"changed_at": T + seq // 30 * DAY + choice([0, 1, -2 * DAY, 5000])}
        for seq in range(1, 500)
    ]
    board_entries = [
        support.entry(id, country, choice([50, 70]), mode)
        for id, mode in rating_keys
        for country in (None, "us", "de", "xx", "", "é")
    ]
    return scores | {
        "users": [support.user(1), *map(random_user, range(2, _USERS + 1))],
        "user_stats": [
            support.rating(id, mode=mode, **random_stats())
            for id, mode in rng.sample(rating_keys, 400)
        ],
        "user_stats_changes": rng.sample(
            changes + changes[::9], len(changes + changes[::9])
        ),
        "beatmaps": [support.beatmap(1)]
        + [
            inject_nulls(
                support.beatmap(
                    id, song_name=choice(_NAMES), ranked=choice([2, 2, 2, 3, 0, 5])
                )
                | {"beatmapset_id": id // 3},
                "beatmap_id",
                "beatmap_md5",
            )
            for id in range(2, _MAPS + 1)
        ],
        "scores_first": [
            inject_nulls(
                support.make_first_place(
                    choice(scores[table])["id"] + choice([0, 0, 1]),
                    skewed_key(_USERS),
                    beatmap_id,
                )
                | {"rx": rx, "mode": mode},
                "beatmap_md5",
                "rx",
                "mode",
            )
            for beatmap_id in range(1, _MAPS + 3)
            for rx, table in enumerate([*scores, "scores"])
            for mode in (0, 3)
        ],
        "user_badges": [
            inject_nulls(support.make_badge(skewed_key(_USERS), choice([36, 59, 7])))
            for _ in range(200)
        ],
        "rap_logs": [
            inject_nulls(
                support.make_log_entry(
                    id,
                    skewed_key(_USERS),
                    text=choice(_NAMES),
                    datetime=random_timestamp(),
                ),
                "id",
            )
            for id in rng.sample(range(1, 200), 120)
        ],
        "boards": rng.sample(board_entries, 1200),
    }
