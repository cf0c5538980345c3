-- The stream ends where the batch job does.
SELECT * FROM ${high_pp_plays}
