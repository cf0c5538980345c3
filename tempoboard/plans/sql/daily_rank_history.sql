WITH days AS (
    SELECT * FROM generate_series(1706659200, 1707868800, 86400) AS t(as_of)
), states AS (
    SELECT * FROM (
        SELECT * FROM days JOIN user_stats_changes ON changed_at <= as_of
        UNION ALL BY NAME
        SELECT * FROM days, user_stats
    )
    QUALIFY row_number() OVER (PARTITION BY as_of, user_id, mode ORDER BY change_seq DESC NULLS LAST) = 1
), ranks AS (
    SELECT as_of, mode, user_id, pp,
           row_number() OVER (PARTITION BY as_of, mode ORDER BY pp DESC, user_id::VARCHAR DESC) AS rank
    FROM states JOIN users ON id = user_id
    WHERE pp > 0 AND mode IN (0, 1, 2, 3, 4, 5, 6, 8) AND privileges & 1 = 1
      AND latest_pp_awarded > as_of - 5184000
)
SELECT r.*, p.rank AS previous_rank
FROM ranks r LEFT JOIN ranks p ON p.as_of = r.as_of - 86400 AND p.mode = r.mode AND p.user_id = r.user_id
