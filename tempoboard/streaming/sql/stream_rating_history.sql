WITH marked AS (
    SELECT *, pp IS DISTINCT FROM lag(pp) OVER (PARTITION BY user_id, mode ORDER BY change_seq) AS differs
    FROM (SELECT DISTINCT * FROM user_stats_changes)
), numbered AS (
    SELECT *, count(*) FILTER (differs) OVER (PARTITION BY user_id, mode ORDER BY change_seq) AS n
    FROM marked
), versions AS (
    SELECT user_id, mode, min(change_seq) AS from_seq, arg_min(changed_at, change_seq) AS valid_from,
           pp, count(*) AS changes
    FROM numbered GROUP BY user_id, mode, n, pp
)
SELECT user_id, mode, from_seq, lead(from_seq) OVER rating AS to_seq,
       valid_from, lead(valid_from) OVER rating AS valid_to, pp, changes
FROM versions
WINDOW rating AS (PARTITION BY user_id, mode ORDER BY from_seq)
