SELECT mode, beatmap_id, scoreid, userid, pp, score_time FROM ${held_first_places}
