SELECT * FROM ${ban_events} UNION ALL SELECT * FROM ${restriction_notices}
