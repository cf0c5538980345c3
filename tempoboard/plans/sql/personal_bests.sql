-- Each public player's best play on each ranked map and mode.
SELECT beatmap_id, mode, id AS score_id, userid, pp
FROM ${ranked_public_plays}
QUALIFY row_number() OVER (PARTITION BY beatmap_id, mode, userid ORDER BY pp DESC, id) = 1
