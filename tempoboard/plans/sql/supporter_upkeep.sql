SELECT id AS user_id, e.privileges, f.can_custom_badge,
       coalesce(held.n, 0) - coalesce(kept.n, 0) AS badges_removed, coalesce(kept.n, 0) AS badges_left
FROM ${expire_supporters} e
JOIN ${sync_custom_badge_flag} f USING (id)
LEFT JOIN (SELECT user_id AS id, count(*) AS n FROM user_badges GROUP BY 1) held USING (id)
LEFT JOIN (SELECT user_id AS id, count(*) AS n FROM ${revoke_supporter_badges} GROUP BY 1) kept USING (id)
