WITH fact_sales_first AS (
  SELECT file_name, min(received_at) AS first_received_at FROM csv_lines GROUP BY file_name),
fact_sales_lines AS (
  SELECT c.file_name AS source_file, c.line_no AS source_line, c.received_at, c.line,
         string_split(regexp_replace(c.line, '\r$', ''), ',') AS f
  FROM csv_lines c JOIN fact_sales_first a ON c.file_name = a.file_name AND c.received_at = a.first_received_at
  WHERE starts_with(c.file_name, 'incoming/fact_sales/') AND c.line_no > 1),
fact_sales_checked AS (
  SELECT *, coalesce((len(f) = 9 AND length(f[1]) <= 50
    AND (f[2] = '' OR (regexp_full_match(regexp_replace(f[2], '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') AND TRY_CAST(regexp_replace(f[2], '^\s+|\s+$', '', 'g') AS BIGINT) IS NOT NULL))
    AND (f[3] = '' OR (regexp_full_match(regexp_replace(f[3], '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') AND TRY_CAST(regexp_replace(f[3], '^\s+|\s+$', '', 'g') AS BIGINT) IS NOT NULL))
    AND (f[4] = '' OR (regexp_full_match(regexp_replace(f[4], '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(regexp_replace(f[4], '^\s+|\s+$', '', 'g') AS DATE) IS NOT NULL))
    AND (f[5] = '' OR (regexp_full_match(regexp_replace(f[5], '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(regexp_replace(f[5], '^\s+|\s+$', '', 'g') AS DATE) IS NOT NULL))
    AND (f[6] = '' OR (regexp_full_match(regexp_replace(f[6], '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(regexp_replace(f[6], '^\s+|\s+$', '', 'g') AS DATE) IS NOT NULL))
    AND (f[7] = '' OR (regexp_full_match(regexp_replace(f[7], '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]{1,2})?') AND TRY_CAST(regexp_replace(f[7], '^\s+|\s+$', '', 'g') AS DECIMAL(12,2)) IS NOT NULL))
    AND (f[8] = '' OR (regexp_full_match(regexp_replace(f[8], '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') AND TRY_CAST(regexp_replace(f[8], '^\s+|\s+$', '', 'g') AS BIGINT) BETWEEN 0 AND 255))
    AND (f[9] = '' OR (regexp_full_match(regexp_replace(f[9], '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]{1,2})?') AND TRY_CAST(regexp_replace(f[9], '^\s+|\s+$', '', 'g') AS DECIMAL(12,2)) IS NOT NULL))), false) AS is_valid
  FROM fact_sales_lines),
dim_customer_info_first AS (
  SELECT file_name, min(received_at) AS first_received_at FROM csv_lines GROUP BY file_name),
dim_customer_info_lines AS (
  SELECT c.file_name AS source_file, c.line_no AS source_line, c.received_at, c.line,
         string_split(regexp_replace(c.line, '\r$', ''), ',') AS f
  FROM csv_lines c JOIN dim_customer_info_first a ON c.file_name = a.file_name AND c.received_at = a.first_received_at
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
dim_product_info_first AS (
  SELECT file_name, min(received_at) AS first_received_at FROM csv_lines GROUP BY file_name),
dim_product_info_lines AS (
  SELECT c.file_name AS source_file, c.line_no AS source_line, c.received_at, c.line,
         string_split(regexp_replace(c.line, '\r$', ''), ',') AS f
  FROM csv_lines c JOIN dim_product_info_first a ON c.file_name = a.file_name AND c.received_at = a.first_received_at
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
SELECT 'fact_sales' AS table_name, count(*) FILTER (WHERE is_valid) AS rows_loaded, count(*) FILTER (WHERE NOT is_valid) AS rows_rejected FROM fact_sales_checked
UNION ALL
SELECT 'dim_customer_info' AS table_name, count(*) FILTER (WHERE is_valid) AS rows_loaded, count(*) FILTER (WHERE NOT is_valid) AS rows_rejected FROM dim_customer_info_checked
UNION ALL
SELECT 'dim_product_info' AS table_name, count(*) FILTER (WHERE is_valid) AS rows_loaded, count(*) FILTER (WHERE NOT is_valid) AS rows_rejected FROM dim_product_info_checked
