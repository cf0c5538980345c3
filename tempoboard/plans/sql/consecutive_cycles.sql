-- Each user's state in each cycle follows from their dates, so no state has to be carried.
WITH accounts AS (
    SELECT *, coalesce(lower(country), 'xx') AS home,
           (privileges & 1 = 1) IS TRUE AND NOT due_before AS public_before,
           (privileges & 1 = 1) IS TRUE AND NOT due_by_now AS public_after
    FROM (
        SELECT users.*, as_of,
               (frozen NOT IN (0, 1) AND frozen <= as_of) IS TRUE AS due_by_now,
               (frozen NOT IN (0, 1) AND frozen <= previous) IS TRUE AS due_before,
               (donor_expire < as_of) IS TRUE AND (donor_expire < previous) IS NOT TRUE AS expires_now
        FROM (VALUES (1706659200::BIGINT, NULL), (1706661000, 1706659200), (1706662800, 1706661000))
            AS clocks(as_of, previous)
        LEFT JOIN users ON true
    )
), ratings AS (
    SELECT *, (public_before AND latest_pp_awarded > as_of - 5184000) IS TRUE AS eligible
    FROM accounts JOIN user_stats ON user_id = id
), named AS (
    SELECT as_of, mode, unnest(['global', 'country']) AS scope, unnest(['', home]) AS country,
           user_id, eligible
    FROM ratings WHERE pp > 0 AND mode IN (0, 1, 2, 3, 4, 5, 6, 8)
), refreshed AS (
    SELECT as_of, mode, scope, country, user_id FROM named WHERE eligible AND country <> 'xx'
    UNION (
        SELECT unnest([1706659200, 1706661000, 1706662800]), mode, scope, country, user_id FROM boards
        EXCEPT
        SELECT as_of, mode, scope, country, user_id FROM named WHERE NOT eligible
    )
), entries AS (
    SELECT b.as_of
    FROM refreshed b LEFT JOIN accounts a ON a.id = b.user_id AND a.as_of = b.as_of
    WHERE (due_by_now AND mode IN (0, 1, 2, 3, 4, 5, 6, 8)
           AND (scope = 'global' OR (scope = 'country' AND b.country = home AND home <> 'xx'))) IS NOT TRUE
)
SELECT as_of,
       count(*) FILTER (expires_now AND privileges & 4 = 4) AS supporters_expired,
       (SELECT count(*) FROM user_badges JOIN accounts a ON id = user_id
        WHERE a.as_of = c.as_of AND a.expires_now AND badge IN (36, 59)) AS badges_removed,
       count(*) FILTER (due_by_now AND NOT due_before) AS users_restricted,
       (SELECT count(*) FROM entries e WHERE e.as_of = c.as_of) AS board_entries,
       (SELECT count(*) FROM rap_logs) + count(*) FILTER (due_by_now) AS log_rows,
       (SELECT count(*) FROM ratings r WHERE r.as_of = c.as_of AND r.eligible
          AND strlen(r.country) = 2 AND upper(r.country) <> 'XX') AS country_total,
       count(*) FILTER (public_after) AS registered_users,
       count(*) FILTER (public_after AND register_datetime > as_of - 86400) AS new_registrations_24h
FROM accounts c
GROUP BY as_of
