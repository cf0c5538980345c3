SELECT cache_key, cache_value FROM ${counter_and_record_entries}
UNION ALL
SELECT cache_key, cache_value FROM ${homepage_cache}
