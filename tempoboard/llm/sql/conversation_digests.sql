WITH turns AS (
    SELECT conv_id, turn, role, coalesce(role, '') AS name, coalesce(text, '') AS text
    FROM conversations
), joined AS (
    SELECT conv_id, count(*) AS n_turns,
        string_agg(name || chr(10) || text || chr(10), '' ORDER BY turn, role, text) AS plain,
        string_agg(if(role = 'assistant', text, ''), '' ORDER BY turn, role, text) AS loss
    FROM turns GROUP BY conv_id
)
SELECT conv_id, n_turns, sha256(plain) AS turns_sha256,
    length(loss) AS loss_chars, sha256(loss) AS loss_sha256,
    length(plain) + 8 * n_turns
        + len(regexp_extract_all(plain, '<\\*(\||/?s>)|\[\\*/?INST\]'))
        + len(regexp_extract_all(plain, '\|\\*>')) AS formatted_chars
FROM joined
