SELECT rx, id, min(id) OVER same AS kept_id, count(*) OVER same AS copies
FROM ${all_plays}
WINDOW same AS (PARTITION BY rx, userid, beatmap_md5, play_mode, completed, pp, time, mods, accuracy)
QUALIFY id <> kept_id
