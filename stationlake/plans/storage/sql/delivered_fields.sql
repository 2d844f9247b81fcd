-- The non-blank delivered lines, split at the commas that lie outside quotes.
WITH split AS (
    SELECT *, regexp_extract_all(line || ',', '("[^"]*"|[^,]*),', 1) AS fields
    FROM observation_lines
    WHERE trim(line, ' ') <> ''
),
named AS (
    SELECT line_id, file_name, line, len(fields) AS field_count,
           nullif(trim(fields[1], '"'), '') AS station_id,
           nullif(trim(fields[2], '"'), '') AS date_int,
           nullif(trim(fields[3], '"'), '') AS element,
           nullif(trim(fields[4], '"'), '') AS value_text,
           nullif(trim(fields[5], '"'), '') AS m_flag,
           nullif(trim(fields[6], '"'), '') AS q_flag,
           nullif(trim(fields[7], '"'), '') AS s_flag,
           nullif(trim(fields[8], '"'), '') AS obs_time
    FROM split
)
SELECT *,
       CASE WHEN regexp_full_match(value_text, '[+-]?[0-9]+')
            THEN try_cast(value_text AS INT) END AS value
FROM named
