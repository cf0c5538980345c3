SELECT beatmap_id, mode,
       row_number() OVER (PARTITION BY beatmap_id, mode ORDER BY pp DESC, score_id)::INT AS position,
       score_id, userid, pp, count(*) OVER (PARTITION BY beatmap_id, mode) AS players
FROM ${personal_bests}
QUALIFY position <= 10
