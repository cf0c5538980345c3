-- The users whose freeze has run out, with the notice about each.
SELECT *,
       coalesce(username, '') || ' has been automatically restricted due to a pending freeze.' AS notice
FROM users
WHERE frozen <= 1706659200 AND frozen NOT IN (0, 1)
