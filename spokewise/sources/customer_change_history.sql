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
  FROM dim_customer_info_lines),
delivered AS (
SELECT source_file, source_line, received_at,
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
FROM dim_customer_info_checked WHERE is_valid),
versions AS (
  SELECT DISTINCT customer_key, customer_id, customer_number, first_name, last_name, country, marital_status, gender, birthdate, create_date, TIMESTAMPTZ '1900-01-01 00:00:00+00' AS valid_from, 0 AS origin, CAST(NULL AS BIGINT) AS source_line, CAST(NULL AS VARCHAR) AS source_file
  FROM dim_customer_info WHERE customer_key IS NOT NULL
  UNION ALL
  SELECT customer_key, customer_id, customer_number, first_name, last_name, country, marital_status, gender, birthdate, create_date, received_at, 1, source_line, source_file FROM delivered WHERE customer_key IS NOT NULL),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY customer_key ORDER BY valid_from, origin, source_line NULLS FIRST, source_file NULLS FIRST, customer_key ASC NULLS FIRST, customer_id ASC NULLS FIRST, customer_number ASC NULLS FIRST, first_name ASC NULLS FIRST, last_name ASC NULLS FIRST, country ASC NULLS FIRST, marital_status ASC NULLS FIRST, gender ASC NULLS FIRST, birthdate ASC NULLS FIRST, create_date ASC NULLS FIRST) AS rn
  FROM versions),
flagged AS (
  SELECT *, rn = 1 OR (p_customer_key IS NOT DISTINCT FROM customer_key AND p_customer_id IS NOT DISTINCT FROM customer_id AND p_customer_number IS NOT DISTINCT FROM customer_number AND p_first_name IS NOT DISTINCT FROM first_name AND p_last_name IS NOT DISTINCT FROM last_name AND p_country IS NOT DISTINCT FROM country AND p_marital_status IS NOT DISTINCT FROM marital_status AND p_gender IS NOT DISTINCT FROM gender AND p_birthdate IS NOT DISTINCT FROM birthdate AND p_create_date IS NOT DISTINCT FROM create_date) IS NOT TRUE AS keep
  FROM (SELECT *, lag(customer_key) OVER w AS p_customer_key,
         lag(customer_id) OVER w AS p_customer_id,
         lag(customer_number) OVER w AS p_customer_number,
         lag(first_name) OVER w AS p_first_name,
         lag(last_name) OVER w AS p_last_name,
         lag(country) OVER w AS p_country,
         lag(marital_status) OVER w AS p_marital_status,
         lag(gender) OVER w AS p_gender,
         lag(birthdate) OVER w AS p_birthdate,
         lag(create_date) OVER w AS p_create_date FROM numbered WINDOW w AS (PARTITION BY customer_key ORDER BY rn)))
SELECT customer_key, customer_id, customer_number, first_name, last_name, country, marital_status, gender, birthdate, create_date, valid_from,
       lead(valid_from) OVER (PARTITION BY customer_key ORDER BY rn) AS valid_to,
       lead(valid_from) OVER (PARTITION BY customer_key ORDER BY rn) IS NULL AS is_current
FROM flagged WHERE keep
