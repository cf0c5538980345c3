SELECT mode, country, user_id, pp,
       row_number() OVER (PARTITION BY mode, country ORDER BY pp DESC, user_id::VARCHAR DESC) AS rank
FROM ${leaderboard_eligibility}
WHERE eligible AND country <> 'xx'
