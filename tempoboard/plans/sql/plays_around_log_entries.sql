SELECT * EXCLUDE (latest), latest.rx AS last_rx, latest.id AS last_score_id, latest.time AS last_time
FROM (
    SELECT l.id AS log_id,
           count(*) FILTER (time > datetime - 604800 AND time <= datetime) AS plays_before,
           count(*) FILTER (time > datetime AND time <= datetime + 604800) AS plays_after,
           max(pp) FILTER (time > datetime - 604800 AND time <= datetime) AS best_pp_before,
           max({'time': time, 'rx': rx, 'id': p.id}) FILTER (time <= datetime) AS latest
    FROM rap_logs l LEFT JOIN ${all_plays} p ON p.userid = l.userid AND time > 0
    GROUP BY l.id
)
