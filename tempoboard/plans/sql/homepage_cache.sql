WITH items AS (
    SELECT 'first_places:' || mode AS feed, position, scoreid AS id, to_json(struct_pack(
               scoreid, userid, username, country, song_name, beatmap_id, beatmapset_id, pp,
               score_time, mods, accuracy)) AS item
    FROM ${recent_first_places}
    UNION ALL
    SELECT 'high_pp:' || mode, position, id, to_json(struct_pack(
               id, userid, pp, time, username, country, song_name, beatmap_id, beatmapset_id,
               mods, accuracy))
    FROM ${high_pp_plays}
    UNION ALL
    SELECT 'trending_beatmaps', position, beatmap_id,
           to_json(struct_pack(beatmap_id, beatmapset_id, song_name, play_count))
    FROM ${trending_beatmaps}
), feed_keys AS (
    SELECT kind || mode AS cache_key, kind || mode AS feed
    FROM (SELECT mode, unnest(['first_places:', 'high_pp:']) AS kind FROM ${modes})
    UNION ALL
    VALUES ('recent_first_places', 'first_places:0'), ('high_pp_plays_24h', 'high_pp:0'),
           ('trending_beatmaps', 'trending_beatmaps')
)
SELECT cache_key, '[' || coalesce(string_agg(item, ',' ORDER BY position), '') || ']' AS cache_value,
       count(item)::INT AS entries, coalesce(string_agg(id, ',' ORDER BY position), '') AS summary
FROM feed_keys LEFT JOIN items USING (feed)
GROUP BY cache_key
UNION ALL
SELECT cache_key, total::VARCHAR, NULL, total::VARCHAR
FROM (UNPIVOT ${site_totals} ON COLUMNS(*) INTO NAME cache_key VALUE total)
