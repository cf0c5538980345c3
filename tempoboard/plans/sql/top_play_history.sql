WITH marked AS (
    SELECT *, (pp <= max(pp) OVER (
        PARTITION BY rx ORDER BY time, id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )) IS NOT TRUE AS is_record
    FROM ${record_contenders}
    WHERE time > 0
), reigns AS (
    SELECT *, (count(*) FILTER (is_record) OVER (PARTITION BY rx ORDER BY time, id))::INT AS record_no
    FROM marked
)
SELECT table_name, record_no, id AS score_id, userid, pp, time,
       count(*) OVER (PARTITION BY rx, record_no) - 1 AS plays_survived
FROM reigns
QUALIFY is_record
