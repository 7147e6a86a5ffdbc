WITH first_arrival AS (
  SELECT file_name, min(received_at) AS first_received_at FROM csv_lines GROUP BY file_name),
dim_product_info_lines AS (
  SELECT c.file_name AS source_file, c.line_no AS source_line, c.received_at, c.line,
         string_split(regexp_replace(c.line, '\r$', ''), ',') AS f
  FROM csv_lines c JOIN first_arrival a ON c.file_name = a.file_name AND c.received_at = a.first_received_at
  WHERE starts_with(c.file_name, 'incoming/dim_product_info/') AND c.line_no > 1),
dim_product_info_checked AS (
  SELECT *, coalesce((len(f) = 11 AND (f[1] = '' OR (regexp_full_match(regexp_replace(f[1], '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') AND TRY_CAST(regexp_replace(f[1], '^\s+|\s+$', '', 'g') AS BIGINT) IS NOT NULL))
    AND (f[2] = '' OR (regexp_full_match(regexp_replace(f[2], '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') AND TRY_CAST(regexp_replace(f[2], '^\s+|\s+$', '', 'g') AS BIGINT) IS NOT NULL))
    AND length(f[3]) <= 30
    AND length(f[4]) <= 50
    AND length(f[5]) <= 30
    AND length(f[6]) <= 30
    AND length(f[7]) <= 30
    AND length(f[8]) <= 30
    AND (f[9] = '' OR (regexp_full_match(regexp_replace(f[9], '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]{1,2})?') AND TRY_CAST(regexp_replace(f[9], '^\s+|\s+$', '', 'g') AS DECIMAL(12,2)) IS NOT NULL))
    AND length(f[10]) <= 30
    AND (f[11] = '' OR (regexp_full_match(regexp_replace(f[11], '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(regexp_replace(f[11], '^\s+|\s+$', '', 'g') AS DATE) IS NOT NULL))), false) AS is_valid
  FROM dim_product_info_lines)
SELECT source_file, source_line,
       CASE WHEN f[1] = '' THEN NULL ELSE TRY_CAST(regexp_replace(f[1], '^\s+|\s+$', '', 'g') AS BIGINT) END AS product_key,
       CASE WHEN f[2] = '' THEN NULL ELSE TRY_CAST(regexp_replace(f[2], '^\s+|\s+$', '', 'g') AS BIGINT) END AS product_id,
       NULLIF(f[3], '') AS product_number,
       NULLIF(f[4], '') AS product_name,
       NULLIF(f[5], '') AS category_id,
       NULLIF(f[6], '') AS category,
       NULLIF(f[7], '') AS subcategory,
       NULLIF(f[8], '') AS maintenance,
       CASE WHEN f[9] = '' THEN NULL ELSE TRY_CAST(regexp_replace(f[9], '^\s+|\s+$', '', 'g') AS DECIMAL(12,2)) END AS cost,
       NULLIF(f[10], '') AS product_line,
       CASE WHEN f[11] = '' THEN NULL ELSE TRY_CAST(regexp_replace(f[11], '^\s+|\s+$', '', 'g') AS DATE) END AS start_date
FROM dim_product_info_checked WHERE is_valid
