SELECT cache_key, cache_value FROM ${homepage_cache} WHERE entries IS NOT NULL
