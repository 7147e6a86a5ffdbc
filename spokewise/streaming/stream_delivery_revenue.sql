WITH loaded AS (
WITH first_arrival AS (
  SELECT file_name, min(received_at) AS first_received_at FROM csv_lines GROUP BY file_name),
fact_sales_lines AS (
  SELECT c.file_name AS source_file, c.line_no AS source_line, c.received_at, c.line,
         string_split(regexp_replace(c.line, '\r$', ''), ',') AS f
  FROM csv_lines c JOIN first_arrival a ON c.file_name = a.file_name AND c.received_at = a.first_received_at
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
  FROM fact_sales_lines)
SELECT source_file, source_line, received_at,
       NULLIF(f[1], '') AS order_number,
       CASE WHEN f[2] = '' THEN NULL ELSE TRY_CAST(regexp_replace(f[2], '^\s+|\s+$', '', 'g') AS BIGINT) END AS product_key,
       CASE WHEN f[3] = '' THEN NULL ELSE TRY_CAST(regexp_replace(f[3], '^\s+|\s+$', '', 'g') AS BIGINT) END AS customer_key,
       CASE WHEN f[4] = '' THEN NULL ELSE TRY_CAST(regexp_replace(f[4], '^\s+|\s+$', '', 'g') AS DATE) END AS order_date,
       CASE WHEN f[5] = '' THEN NULL ELSE TRY_CAST(regexp_replace(f[5], '^\s+|\s+$', '', 'g') AS DATE) END AS shipping_date,
       CASE WHEN f[6] = '' THEN NULL ELSE TRY_CAST(regexp_replace(f[6], '^\s+|\s+$', '', 'g') AS DATE) END AS due_date,
       CASE WHEN f[7] = '' THEN NULL ELSE TRY_CAST(regexp_replace(f[7], '^\s+|\s+$', '', 'g') AS DECIMAL(12,2)) END AS sales_amount,
       CASE WHEN f[8] = '' THEN NULL ELSE CAST(TRY_CAST(regexp_replace(f[8], '^\s+|\s+$', '', 'g') AS BIGINT) AS SMALLINT) END AS quantity,
       CASE WHEN f[9] = '' THEN NULL ELSE TRY_CAST(regexp_replace(f[9], '^\s+|\s+$', '', 'g') AS DECIMAL(12,2)) END AS price
FROM fact_sales_checked WHERE is_valid
)
SELECT CAST(received_at AS DATE) AS received_day, count(*) AS lines,
       CAST(sum(sales_amount) AS DECIMAL(38,2)) AS total_sales,
       count(CASE WHEN date_diff('day', order_date, CAST(received_at AS DATE)) > 30 THEN 1 END) AS late_lines
FROM loaded GROUP BY 1
