SELECT userid, mode,
       row_number() OVER (PARTITION BY userid, mode ORDER BY pp DESC, score_id)::INT AS position,
       score_id, beatmap_id, pp, rank() OVER (PARTITION BY beatmap_id, mode ORDER BY pp DESC) AS map_rank
FROM ${personal_bests}
QUALIFY position <= 10
