WITH stepped AS (
    SELECT table_name, id, id >= id_offset AS is_current,
           id - lag(id) OVER (PARTITION BY table_name, id >= id_offset ORDER BY id) - 1 AS gap
    FROM ${all_plays} JOIN ${score_tables} USING (table_name)
)
SELECT table_name, auto_increment - id_offset AS catalog_count,
       coalesce(max(id) FILTER (is_current) + 1 - id_offset, 0) AS id_count,
       count(id) AS stored_rows, count(*) FILTER (NOT is_current) AS legacy_rows,
       count(*) FILTER (is_current AND gap > 0) AS gaps,
       coalesce(sum(gap) FILTER (is_current), 0)::BIGINT AS missing_ids,
       coalesce(max(gap) FILTER (is_current), 0) AS longest_gap
FROM ${score_tables}
LEFT JOIN (FROM table_sequences WHERE table_schema = 'game') USING (table_name)
LEFT JOIN stepped USING (table_name)
GROUP BY table_name, auto_increment, id_offset
