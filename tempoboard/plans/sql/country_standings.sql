SELECT *, total_pp / sum(total_pp) OVER (PARTITION BY mode) AS pp_share,
       row_number() OVER (PARTITION BY mode ORDER BY total_pp DESC, country DESC)::INT AS rank
FROM (
    SELECT mode, country, count(*) AS players, sum(pp)::BIGINT AS total_pp,
           list(pp ORDER BY pp)[(count(*) + 1) // 2] AS median_pp,
           first(user_id ORDER BY rank) AS top_user_id
    FROM ${country_leaderboard}
    GROUP BY mode, country
)
