SELECT table_name, coalesce(userid, 0) AS user_id, if(userid IS NULL, '', username) AS username,
       coalesce(round_even(pp, 0), 0)::BIGINT AS pp
FROM ${score_tables} LEFT JOIN (
    SELECT * FROM ${record_contenders}
    QUALIFY row_number() OVER (PARTITION BY rx ORDER BY pp DESC, id) = 1
) USING (table_name)
