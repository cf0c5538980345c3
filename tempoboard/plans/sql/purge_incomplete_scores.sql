WITH assessed AS (
    SELECT rx, id, (completed < 3 AND time < 1706659200 - 86400) IS TRUE AS purged FROM ${all_plays}
)
SELECT table_name, count(*) FILTER (purged) AS purged_rows, count(*) FILTER (NOT purged) AS kept_rows,
       coalesce(sum(id) FILTER (NOT purged), 0)::DECIMAL(38, 0) AS kept_id_sum,
       (SELECT count(*) FROM scores_first f JOIN assessed j ON j.rx = f.rx AND j.id = f.scoreid
        WHERE j.purged AND f.rx = t.rx) AS first_places_lost
FROM ${score_tables} t LEFT JOIN assessed ON assessed.rx = t.rx
GROUP BY table_name, t.rx
