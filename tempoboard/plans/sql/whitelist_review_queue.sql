SELECT userid, mode, count(*) AS high_plays, first(id ORDER BY pp DESC, id) AS best_score_id,
       max(pp) AS best_pp, (SELECT count(*) FROM rap_logs l WHERE l.userid = p.userid) AS log_entries
FROM ${ranked_public_plays} p
WHERE pp >= threshold AND coalesce(whitelist, 0) & if(mode < 4, 1, 2) = 0
GROUP BY userid, mode
