-- A play is shown if it is among the day's ten newest at the first refresh after it arrived.
WITH arrivals AS (
    SELECT rx, id, (max(time) OVER (PARTITION BY rx ORDER BY id) + 1799) // 1800 * 1800 AS refresh
    FROM ${all_plays} WHERE time > 0
), outstanding AS (
    SELECT mode, id, time, refresh, count(*) OVER (PARTITION BY mode, refresh) AS arrived
    FROM ${ranked_public_plays} JOIN arrivals USING (rx, id) WHERE pp >= threshold
)
SELECT mode, make_timestamp((refresh - 1) * 1000000)::DATE AS day, count(*) AS outstanding_plays,
       count(*) FILTER (newer >= 10 OR time <= refresh - 86400) AS never_shown,
       max(arrived) AS most_per_refresh
FROM (
    SELECT *, (
        SELECT count(*) FROM outstanding o
        WHERE o.mode = p.mode AND o.refresh <= p.refresh
          AND (o.time > p.time OR (o.time = p.time AND o.id > p.id))
    ) AS newer
    FROM outstanding p
)
GROUP BY 1, 2
