SELECT mode, user_id, pp,
       row_number() OVER (PARTITION BY mode ORDER BY pp DESC, user_id::VARCHAR DESC) AS rank
FROM ${leaderboard_eligibility}
WHERE eligible
