WITH first_arrival AS (
  SELECT file_name, min(received_at) AS first_received_at FROM csv_lines GROUP BY file_name),
dim_customer_info_lines AS (
  SELECT c.file_name AS source_file, c.line_no AS source_line, c.received_at, c.line,
         string_split(regexp_replace(c.line, '\r$', ''), ',') AS f
  FROM csv_lines c JOIN first_arrival a ON c.file_name = a.file_name AND c.received_at = a.first_received_at
  WHERE starts_with(c.file_name, 'incoming/dim_customer_info/') AND c.line_no > 1),
dim_customer_info_checked AS (
  SELECT *, coalesce((len(f) = 10 AND (f[1] = '' OR (regexp_full_match(regexp_replace(f[1], '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') AND TRY_CAST(regexp_replace(f[1], '^\s+|\s+$', '', 'g') AS BIGINT) IS NOT NULL))
    AND (f[2] = '' OR (regexp_full_match(regexp_replace(f[2], '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') AND TRY_CAST(regexp_replace(f[2], '^\s+|\s+$', '', 'g') AS BIGINT) IS NOT NULL))
    AND length(f[3]) <= 50
    AND length(f[4]) <= 50
    AND length(f[5]) <= 50
    AND length(f[6]) <= 50
    AND length(f[7]) <= 50
    AND length(f[8]) <= 50
    AND (f[9] = '' OR (regexp_full_match(regexp_replace(f[9], '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(regexp_replace(f[9], '^\s+|\s+$', '', 'g') AS DATE) IS NOT NULL))
    AND (f[10] = '' OR (regexp_full_match(regexp_replace(f[10], '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(regexp_replace(f[10], '^\s+|\s+$', '', 'g') AS DATE) IS NOT NULL))), false) AS is_valid
  FROM dim_customer_info_lines)
SELECT source_file, source_line,
       CASE WHEN f[1] = '' THEN NULL ELSE TRY_CAST(regexp_replace(f[1], '^\s+|\s+$', '', 'g') AS BIGINT) END AS customer_key,
       CASE WHEN f[2] = '' THEN NULL ELSE TRY_CAST(regexp_replace(f[2], '^\s+|\s+$', '', 'g') AS BIGINT) END AS customer_id,
       NULLIF(f[3], '') AS customer_number,
       NULLIF(f[4], '') AS first_name,
       NULLIF(f[5], '') AS last_name,
       NULLIF(f[6], '') AS country,
       NULLIF(f[7], '') AS marital_status,
       NULLIF(f[8], '') AS gender,
       CASE WHEN f[9] = '' THEN NULL ELSE TRY_CAST(regexp_replace(f[9], '^\s+|\s+$', '', 'g') AS DATE) END AS birthdate,
       CASE WHEN f[10] = '' THEN NULL ELSE TRY_CAST(regexp_replace(f[10], '^\s+|\s+$', '', 'g') AS DATE) END AS create_date
FROM dim_customer_info_checked WHERE is_valid
