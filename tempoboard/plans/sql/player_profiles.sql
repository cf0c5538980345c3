SELECT user_id, mode, username, s.pp, g.rank AS global_rank, c.rank AS country_rank,
       coalesce(play_count, 0) AS play_count, best_pp, coalesce(first_places, 0) AS first_places
FROM user_stats s
JOIN users ON id = user_id
LEFT JOIN ${global_leaderboard} g USING (user_id, mode)
LEFT JOIN ${country_leaderboard} c USING (user_id, mode)
LEFT JOIN (
    SELECT userid AS user_id, mode, count(*) AS play_count, max(pp) FILTER (completed = 3) AS best_pp
    FROM ${plays_with_mode} GROUP BY 1, 2
) USING (user_id, mode)
LEFT JOIN (
    SELECT userid AS user_id, mode + 4 * rx AS mode, count(*) AS first_places
    FROM scores_first GROUP BY 1, 2
) USING (user_id, mode)
WHERE s.pp > 0 AND mode IN (0, 1, 2, 3, 4, 5, 6, 8) AND privileges & 1 = 1
