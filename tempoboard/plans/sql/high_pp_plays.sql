SELECT mode, position, id, userid, round_even(pp, 0) AS pp,
       strftime(make_timestamp(time * 1000000), '%Y-%m-%dT%H:%M:%S+00:00') AS time,
       username, country, song_name, beatmap_id, beatmapset_id, mods, accuracy
FROM (
    SELECT *, row_number() OVER (PARTITION BY mode ORDER BY time DESC, id DESC)::INT AS position
    FROM ${ranked_public_plays}
    WHERE pp >= threshold AND time > 1706659200 - 86400
)
WHERE position <= 10
