WITH clocks AS (
    SELECT 1706659200::BIGINT + unnest([0, 1800, 86400, 604800, 2592000, 7776000]) AS as_of
)
SELECT as_of, 'high_pp:' || mode AS feed,
       row_number() OVER (PARTITION BY as_of, mode ORDER BY time DESC, id DESC)::INT AS position,
       id::VARCHAR AS member, round_even(pp, 0) AS value
FROM ${ranked_public_plays} JOIN clocks ON time > as_of - 86400
WHERE pp >= threshold
QUALIFY position <= 10
UNION ALL
SELECT as_of, 'trending_beatmaps',
       row_number() OVER (PARTITION BY as_of ORDER BY count(*) DESC, beatmap_id)::INT AS position,
       beatmap_id::VARCHAR, count(*)::DOUBLE
FROM ${all_plays} JOIN beatmaps USING (beatmap_md5) JOIN clocks ON time > as_of - 604800
WHERE ranked IN (2, 3)
GROUP BY as_of, beatmap_id
QUALIFY position <= 10
UNION ALL
SELECT as_of, 'country_list',
       row_number() OVER (PARTITION BY as_of ORDER BY count(*) DESC, upper(country) DESC)::INT,
       upper(country), count(*)::DOUBLE
FROM ${merge_stat_changes} JOIN users ON id = user_id
JOIN clocks ON latest_pp_awarded > as_of - 5184000
WHERE privileges & 1 = 1 AND strlen(country) = 2 AND upper(country) <> 'XX'
GROUP BY as_of, upper(country)
