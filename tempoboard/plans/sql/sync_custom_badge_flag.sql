SELECT * REPLACE (
    CASE WHEN donor_expire < 1706659200 THEN 0 WHEN donor_expire > 1706659200 THEN 1
         ELSE can_custom_badge END AS can_custom_badge
)
FROM users
