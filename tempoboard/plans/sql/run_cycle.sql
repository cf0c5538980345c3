WITH refreshed AS ${refresh_leaderboards}, maintained AS ${maintained_users}
SELECT 'board' AS store, concat_ws(':', mode, scope, country) AS name, user_id::VARCHAR AS member,
       pp::VARCHAR AS value
FROM (WITH boards AS (FROM refreshed) FROM ${evict_from_leaderboards})
UNION ALL
SELECT 'countries', 'country_list', country, user_count::VARCHAR FROM ${country_activity}
UNION ALL
SELECT 'cache', cache_key, '', cache_value
FROM (
    WITH users AS (FROM maintained)
    SELECT cache_key, cache_value FROM ${counter_and_record_entries}
    UNION ALL
    SELECT cache_key, summary FROM ${homepage_cache}
)
