SELECT user_id, badge
FROM user_badges LEFT JOIN users ON id = user_id
WHERE (badge IN (36, 59) AND donor_expire < 1706659200) IS NOT TRUE
