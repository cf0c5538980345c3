SELECT mode, threshold, count(pp) AS plays, count(*) FILTER (pp >= threshold) AS high_plays,
       list(pp ORDER BY pp)[(count(pp) * 50 + 99) // 100] AS p50,
       list(pp ORDER BY pp)[(count(pp) * 90 + 99) // 100] AS p90,
       list(pp ORDER BY pp)[(count(pp) * 99 + 99) // 100] AS p99
FROM ${modes} LEFT JOIN ${ranked_public_plays} USING (mode, threshold)
GROUP BY mode, threshold
