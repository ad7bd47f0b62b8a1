WITH addresses AS (
    SELECT download_id, string_split(regexp_replace(url, '^[a-z-]+://', ''), '?') AS halves,
        string_split(halves[1], '/') AS steps,
        string_split(array_to_string(halves[2:], '?'), '&') AS parameters
    FROM cube_files
)
SELECT download_id, nullif(steps[1], '') AS host,
    nullif(array_to_string(steps[2:], '/'), '') AS path,
    nullif([p[8:] FOR p IN parameters IF prefix(p, 'format=')][1], '') AS format_param,
    nullif([p[6:] FOR p IN parameters IF prefix(p, 'lang=')][1], '') AS lang_param
FROM addresses
