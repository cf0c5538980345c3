-- The board entries that the due users lose.
SELECT b.*
FROM boards b JOIN ${due_users} u ON u.id = b.user_id
WHERE mode IN (0, 1, 2, 3, 4, 5, 6, 8)
  AND (scope = 'global' OR (scope = 'country' AND b.country = lower(u.country) AND b.country <> 'xx'))
