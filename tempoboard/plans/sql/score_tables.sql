-- The score tables with their rule variant and the offset of their ids.
SELECT * FROM (VALUES
    (0, 'scores', 500000000), (1, 'scores_relax', 0), (2, 'scores_ap', 6148914691236517204)
) AS t(rx, table_name, id_offset)
