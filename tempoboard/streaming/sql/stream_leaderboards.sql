-- Each entry ends as the last change that names it leaves it.
WITH named AS (
    SELECT change_seq, mode, unnest(['global', 'country']) AS scope,
           unnest(['', coalesce(lower(users.country), 'xx')]) AS country, user_id, pp,
           (privileges & 1 = 1 AND latest_pp_awarded > 1707868800 - 5184000) IS TRUE AS eligible
    FROM user_stats_changes JOIN users ON id = user_id
    WHERE pp > 0 AND mode IN (0, 1, 2, 3, 4, 5, 6, 8)
), decisive AS (
    SELECT * FROM named
    WHERE NOT (eligible AND country = 'xx')
    QUALIFY row_number() OVER (PARTITION BY mode, scope, country, user_id ORDER BY change_seq DESC) = 1
)
SELECT mode, scope, country, user_id, pp FROM decisive WHERE eligible
UNION ALL
SELECT mode, scope, country, user_id, pp FROM boards ANTI JOIN decisive USING (mode, scope, country, user_id)
