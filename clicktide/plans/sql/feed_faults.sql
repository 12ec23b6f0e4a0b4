-- The invalid feed lines, with the position of the first field at fault.
WITH layouts(feed, types, trims) AS (
    VALUES ('behavior', 'LLITL', true), ('ad_click', 'LLTTL', true), ('login', 'LTTL', true),
           ('order', 'LTTL', false), ('receipt', 'TTL', false)
), split AS (
    SELECT *, list_transform(
        string_split(line, ','),
        lambda part: if(trims, regexp_replace(part, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), part)
    ) AS fields
    FROM feed_lines LEFT JOIN layouts USING (feed)
), judged AS (
    SELECT *, list_filter(
        range(1, length(types) + 1),
        lambda n: fields[n] IS NULL OR types[n] <> 'T' AND (
            NOT regexp_full_match(fields[n], '[+-]?[0-9]+')
            OR try_cast(fields[n] AS BIGINT) IS NULL
            OR types[n] = 'I' AND try_cast(fields[n] AS INT) IS NULL
        )
    )[1]::INT AS bad_field,
    types IS NOT NULL AND bad_field IS NULL AS is_valid
    FROM split
)
SELECT seq, feed, line, bad_field FROM judged WHERE NOT is_valid
