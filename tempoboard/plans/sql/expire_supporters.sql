SELECT * REPLACE (
    if(donor_expire < 1706659200 AND privileges & 4 = 4, privileges - (privileges & 8388612), privileges)
        AS privileges
)
FROM users
