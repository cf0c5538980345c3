SELECT *, row_number() OVER (ORDER BY user_count DESC, country DESC)::INT AS position
FROM (
    SELECT upper(country) AS country, count(*) AS user_count
    FROM user_stats JOIN users ON id = user_id
    WHERE latest_pp_awarded > 1706659200 - 5184000 AND privileges & 1 = 1
      AND strlen(country) = 2 AND upper(country) <> 'XX'
    GROUP BY 1
)
