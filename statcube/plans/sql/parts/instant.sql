(CASE WHEN regexp_full_match(
    @, '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:?\d\d)?)?'
) THEN
    try_cast(regexp_extract(@, '^.{10}(.{9}(\.\d+)?)?') AS TIMESTAMP)
    - to_minutes(coalesce(
        try_cast(regexp_extract(@[20:], '[+-]\d\d') AS INT) * 60
        + try_cast(regexp_extract(@[20:], '[+-]') || right(@, 2) AS INT), 0))
END)
