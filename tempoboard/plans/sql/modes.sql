-- The eight modes with their threshold for outstanding plays.
SELECT * FROM (VALUES
    (0, 0, 0, 700), (1, 0, 1, 700), (2, 0, 2, 700), (3, 0, 3, 600),
    (4, 1, 0, 1300), (5, 1, 1, 800), (6, 1, 2, 700), (8, 2, 0, 500)
) AS t(mode, rx, play_mode, threshold)
