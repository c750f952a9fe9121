-- Every array element of the input as text, and as a time, a number and a whole number.
WITH texts AS (
    SELECT response_id, name, unnest(range(length))::INT AS position,
           unnest(json_extract_string(content, '$[*]')) AS text
    FROM {series:$input} WHERE is_array),
parts AS (
    SELECT *,
           regexp_extract(
               text,
               '^(\d{4}-\d\d-\d\d)(?:T((?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d)?)'
               || '(?:Z|([+-])(\d\d):([0-5]\d))?)?$',
               ['day', 'clock', 'sign', 'hours', 'minutes']) AS part,
           if(regexp_full_match(text, ' *-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)? *'),
              try_cast(text AS DOUBLE), NULL) AS parsed
    FROM texts)
SELECT response_id, name, position, text,
       try_cast(part.day AS DATE) + coalesce(try_cast(part.clock AS TIME), TIME '00:00')
           - to_minutes(coalesce(try_cast(part.sign || part.hours AS INT) * 60
                                 + try_cast(part.sign || part.minutes AS INT), 0)) AS instant,
       if(isfinite(parsed), parsed, NULL) AS number,
       if(parsed = floor(parsed), try_cast(text AS BIGINT), NULL) AS whole
FROM parts
