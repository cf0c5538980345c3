SELECT ${registered_users} AS registered_users, ${ranked_beatmaps} AS ranked_beatmaps,
       ${total_playtime_years} AS total_playtime_years, ${new_registrations} AS new_registrations_24h
