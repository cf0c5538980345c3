SELECT mode, user_id, o.pp AS old_pp, o.rank AS old_rank, n.pp AS new_pp, n.rank AS new_rank,
       o.rank - n.rank AS places_gained
FROM (
    SELECT *, row_number() OVER (PARTITION BY mode ORDER BY pp DESC, user_id::VARCHAR DESC) AS rank
    FROM boards WHERE scope = 'global' AND country = ''
) o
FULL JOIN ${global_leaderboard} n USING (mode, user_id)
