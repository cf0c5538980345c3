SELECT mode, position, scoreid, userid, username, country, song_name, beatmap_id, beatmapset_id, pp,
       strftime(make_timestamp(score_time * 1000000), '%Y-%m-%dT%H:%M:%S+00:00') AS score_time,
       mods, accuracy
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY mode ORDER BY score_time DESC NULLS LAST, scoreid DESC, beatmap_id
    )::INT AS position
    FROM ${held_first_places}
)
WHERE position <= 10
