WITH turns AS (
    SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text
    FROM conversations
    WHERE conv_id IS NOT NULL
),
formatted AS (
    SELECT *,
        role || chr(10) || text || chr(10) AS plain,
        if(role = 'assistant', text, '') AS loss_text,
        length('<|im_start|>' || role || '<|im_sep|>' || text || '<|im_end|>')
        -- Each escape is one more character.
        + len(regexp_extract_all(
            plain, '[<\[]\\*(\|(im_start|im_sep|im_end|endoftext)\|>|/?s>|/?INST\])'
        )) AS formatted_chars
    FROM turns
)
SELECT
    conv_id,
    count(*) AS n_turns,
    sha256(string_agg(plain, '' ORDER BY turn NULLS LAST, role, text)) AS turns_sha256,
    sum(length(loss_text))::BIGINT AS loss_chars,
    sha256(string_agg(loss_text, '' ORDER BY turn NULLS LAST, role, text)) AS loss_sha256,
    sum(formatted_chars)::BIGINT AS formatted_chars
FROM formatted
GROUP BY conv_id
