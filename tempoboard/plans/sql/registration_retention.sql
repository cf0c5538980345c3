WITH members AS (
    SELECT id AS userid, register_datetime,
           date_trunc('month', make_timestamp(register_datetime * 1000000))::DATE AS cohort_month
    FROM users WHERE register_datetime > 0
), active AS (
    SELECT cohort_month, userid,
           date_diff('month', cohort_month, make_timestamp(time * 1000000)::DATE)::INT AS months_since
    FROM members JOIN ${all_plays} USING (userid)
    WHERE time >= register_datetime
    UNION
    SELECT cohort_month, NULL, 0 FROM members
)
SELECT cohort_month, months_since, cohort_size, count(userid) AS active_users,
       count(userid) / cohort_size AS retention
FROM active JOIN (SELECT cohort_month, count(*) AS cohort_size FROM members GROUP BY 1) USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
