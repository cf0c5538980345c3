-- The plays that belong to one of the eight modes.
SELECT * FROM ${all_plays} JOIN ${modes} USING (rx, play_mode)
