WITH numbered AS (
    SELECT topic_partition, record_offset, unnest(string_split(line, chr(10))) AS text,
        generate_subscripts(string_split(line, chr(10)), 1)::INTEGER AS line_number
    FROM decoded WHERE reason = 'malformed'
),
cut AS (
    SELECT *, [
        regexp_replace(piece, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
        FOR piece IN [parts[1], parts[2], if(len(parts) > 2, array_to_string(parts[3:], ','), NULL)]
    ] AS pieces
    FROM (SELECT *, string_split(rtrim(text, ','), ',') AS parts FROM numbered)
)
SELECT topic_partition, record_offset, line_number, pieces[1] AS user_id,
    try_cast(pieces[2] AS BIGINT) AS ts_ms, pieces[3] AS url
FROM cut
WHERE regexp_full_match(pieces[2], '[+-]?[0-9]+')
    AND ts_ms BETWEEN -9223372036854775 AND 9223372036854775
