SELECT rx, id, status, if(status = 'ok', play_mode + 4 * rx, NULL) AS mode,
       if(status = 'ok', make_timestamp(time * 1000000)::DATE, NULL) AS play_date,
       if(status = 'ok', beatmap_id, NULL) AS beatmap_id
FROM (
    SELECT p.*, beatmap_id,
           CASE WHEN userid IS NULL OR p.beatmap_md5 IS NULL OR p.play_mode IS NULL
                     OR completed IS NULL OR time IS NULL THEN 'missing_field'
                WHEN m.mode IS NULL THEN 'bad_mode'
                WHEN time <= 0 THEN 'bad_time'
                WHEN u.id IS NULL THEN 'unknown_user'
                WHEN beatmap_id IS NULL THEN 'unknown_map'
                ELSE 'ok' END AS status
    FROM ${all_plays} p
    LEFT JOIN ${modes} m USING (rx, play_mode)
    LEFT JOIN beatmaps USING (beatmap_md5)
    LEFT JOIN users u ON u.id = p.userid
)
