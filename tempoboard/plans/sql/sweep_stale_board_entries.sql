SELECT * FROM (
    SELECT b.*,
           CASE WHEN u.id IS NULL THEN 'no_user'
                WHEN coalesce(s.pp, 0) <= 0 THEN 'no_rating'
                WHEN scope = 'country' AND b.country = 'xx' THEN 'unknown_country'
                WHEN scope = 'country' AND b.country <> coalesce(lower(u.country), 'xx') THEN 'moved'
           END AS reason
    FROM boards b
    LEFT JOIN users u ON u.id = b.user_id
    LEFT JOIN user_stats s ON s.user_id = b.user_id AND s.mode = b.mode
)
WHERE reason IS NOT NULL
