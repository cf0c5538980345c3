WITH named AS (
    SELECT mode, 'global' AS scope, '' AS country, user_id, pp, eligible FROM ${leaderboard_eligibility}
    UNION ALL
    SELECT mode, 'country', country, user_id, pp, eligible FROM ${leaderboard_eligibility}
    WHERE NOT (eligible AND country = 'xx')
)
SELECT mode, scope, country, user_id, pp FROM named WHERE eligible
UNION ALL
SELECT mode, scope, country, user_id, pp FROM boards ANTI JOIN named USING (mode, scope, country, user_id)
