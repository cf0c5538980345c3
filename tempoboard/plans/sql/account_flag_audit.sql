SELECT id AS user_id, 'premium_after_expiry' AS finding FROM users
WHERE privileges & 8388612 = 8388608 AND donor_expire < 1706659200
UNION ALL
SELECT id, 'supporter_without_expiry' FROM users WHERE privileges & 4 = 4 AND donor_expire IS NULL
UNION ALL
SELECT id, 'paid_without_privileges' FROM users WHERE privileges & 4 = 0 AND donor_expire > 1706659200
UNION ALL
SELECT id, 'paid_without_badge' FROM users u
WHERE donor_expire > 1706659200
  AND NOT EXISTS (FROM user_badges WHERE user_id = u.id AND badge IN (36, 59))
UNION ALL
SELECT id, 'frozen_without_deadline' FROM users WHERE privileges & 1 = 1 AND frozen = 1
UNION ALL
SELECT id, 'privileges_missing' FROM users WHERE privileges IS NULL
UNION ALL
SELECT id, finding
FROM (
    SELECT id, unnest([
        if(privileges & 8388608 <> 0, 'premium_without_expiry', NULL),
        if(id IN (SELECT user_id FROM user_badges WHERE badge IN (36, 59)), 'badge_without_expiry', NULL),
        if(can_custom_badge <> 0, 'custom_badge_without_expiry', NULL)
    ]) AS finding
    FROM users WHERE donor_expire IS NULL AND (privileges & 4 = 4) IS NOT TRUE
)
WHERE finding IS NOT NULL
