WITH stretches AS (
    SELECT lang, regexp_extract_all(stretch, '[^\x20\x09]+') AS words
    FROM (
        SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[.,;:!?\x0A-\x0D]'
        )) AS stretch
        FROM documents
    )
), counts AS (
    SELECT lang, phrase, count(*) AS f
    FROM (
        SELECT lang, unnest(list_transform(
            range(1, len(words) - size + 2), lambda i: words[i : i + size - 1]
        )) AS phrase
        FROM (SELECT *, unnest(range(1, 6)) AS size FROM stretches)
    )
    GROUP BY ALL
), candidates AS (
    FROM counts WHERE f >= 100 AND len(phrase) >= 2
), fragments AS (
    SELECT lang, phrase[i:j] AS phrase, f, i > 1 AS has_left, j < len(longer.phrase) AS has_right
    FROM (
        SELECT *, unnest(range(i, len(phrase) + 1)) AS j
        FROM (SELECT *, unnest(range(1, len(phrase))) AS i FROM candidates)
    ) AS longer
    WHERE j - i + 1 < len(longer.phrase)
), cuts AS (
    SELECT c.*, unnest(range(1, len(c.phrase))) AS k
    FROM candidates c ANTI JOIN fragments g ON g.lang = c.lang AND g.phrase = c.phrase AND g.f >= c.f
), weakest AS (
    SELECT c.lang, array_to_string(c.phrase, ' ') AS phrase, c.f AS a, x.f AS l, y.f AS r, n,
        (1000::HUGEINT * c.f * n // (x.f::HUGEINT * y.f))::BIGINT AS score,
        (SELECT coalesce(max(f), 0) FROM fragments g
         WHERE g.lang = c.lang AND g.phrase = c.phrase AND has_left) AS left_extension,
        (SELECT coalesce(max(f), 0) FROM fragments g
         WHERE g.lang = c.lang AND g.phrase = c.phrase AND has_right) AS right_extension
    FROM cuts c
    JOIN counts x ON x.lang = c.lang AND x.phrase = c.phrase[:k]
    JOIN counts y ON y.lang = c.lang AND y.phrase = c.phrase[k + 1:]
    JOIN (SELECT lang, sum(len(words))::BIGINT AS n FROM stretches GROUP BY lang) t ON t.lang = c.lang
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score, left_extension, right_extension
FROM weakest QUALIFY rank <= 2000
