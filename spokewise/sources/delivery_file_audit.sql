WITH checked AS (
  SELECT file_name, received_at, (len(f) = 9 AND length(f[1]) <= 50
    AND (f[2] = '' OR (regexp_full_match(regexp_replace(f[2], '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') AND TRY_CAST(regexp_replace(f[2], '^\s+|\s+$', '', 'g') AS BIGINT) IS NOT NULL))
    AND (f[3] = '' OR (regexp_full_match(regexp_replace(f[3], '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') AND TRY_CAST(regexp_replace(f[3], '^\s+|\s+$', '', 'g') AS BIGINT) IS NOT NULL))
    AND (f[4] = '' OR (regexp_full_match(regexp_replace(f[4], '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(regexp_replace(f[4], '^\s+|\s+$', '', 'g') AS DATE) IS NOT NULL))
    AND (f[5] = '' OR (regexp_full_match(regexp_replace(f[5], '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(regexp_replace(f[5], '^\s+|\s+$', '', 'g') AS DATE) IS NOT NULL))
    AND (f[6] = '' OR (regexp_full_match(regexp_replace(f[6], '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(regexp_replace(f[6], '^\s+|\s+$', '', 'g') AS DATE) IS NOT NULL))
    AND (f[7] = '' OR (regexp_full_match(regexp_replace(f[7], '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]{1,2})?') AND TRY_CAST(regexp_replace(f[7], '^\s+|\s+$', '', 'g') AS DECIMAL(12,2)) IS NOT NULL))
    AND (f[8] = '' OR (regexp_full_match(regexp_replace(f[8], '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') AND TRY_CAST(regexp_replace(f[8], '^\s+|\s+$', '', 'g') AS BIGINT) BETWEEN 0 AND 255))
    AND (f[9] = '' OR (regexp_full_match(regexp_replace(f[9], '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]{1,2})?') AND TRY_CAST(regexp_replace(f[9], '^\s+|\s+$', '', 'g') AS DECIMAL(12,2)) IS NOT NULL))) AS is_valid
  FROM (SELECT file_name, received_at, string_split(regexp_replace(line, '\r$', ''), ',') AS f FROM csv_lines
        WHERE starts_with(file_name, 'incoming/fact_sales/') AND line_no > 1)
  UNION ALL
  SELECT file_name, received_at, (len(f) = 10 AND (f[1] = '' OR (regexp_full_match(regexp_replace(f[1], '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') AND TRY_CAST(regexp_replace(f[1], '^\s+|\s+$', '', 'g') AS BIGINT) IS NOT NULL))
    AND (f[2] = '' OR (regexp_full_match(regexp_replace(f[2], '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') AND TRY_CAST(regexp_replace(f[2], '^\s+|\s+$', '', 'g') AS BIGINT) IS NOT NULL))
    AND length(f[3]) <= 50
    AND length(f[4]) <= 50
    AND length(f[5]) <= 50
    AND length(f[6]) <= 50
    AND length(f[7]) <= 50
    AND length(f[8]) <= 50
    AND (f[9] = '' OR (regexp_full_match(regexp_replace(f[9], '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(regexp_replace(f[9], '^\s+|\s+$', '', 'g') AS DATE) IS NOT NULL))
    AND (f[10] = '' OR (regexp_full_match(regexp_replace(f[10], '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(regexp_replace(f[10], '^\s+|\s+$', '', 'g') AS DATE) IS NOT NULL))) AS is_valid
  FROM (SELECT file_name, received_at, string_split(regexp_replace(line, '\r$', ''), ',') AS f FROM csv_lines
        WHERE starts_with(file_name, 'incoming/dim_customer_info/') AND line_no > 1)
  UNION ALL
  SELECT file_name, received_at, (len(f) = 11 AND (f[1] = '' OR (regexp_full_match(regexp_replace(f[1], '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') AND TRY_CAST(regexp_replace(f[1], '^\s+|\s+$', '', 'g') AS BIGINT) IS NOT NULL))
    AND (f[2] = '' OR (regexp_full_match(regexp_replace(f[2], '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') AND TRY_CAST(regexp_replace(f[2], '^\s+|\s+$', '', 'g') AS BIGINT) IS NOT NULL))
    AND length(f[3]) <= 30
    AND length(f[4]) <= 50
    AND length(f[5]) <= 30
    AND length(f[6]) <= 30
    AND length(f[7]) <= 30
    AND length(f[8]) <= 30
    AND (f[9] = '' OR (regexp_full_match(regexp_replace(f[9], '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]{1,2})?') AND TRY_CAST(regexp_replace(f[9], '^\s+|\s+$', '', 'g') AS DECIMAL(12,2)) IS NOT NULL))
    AND length(f[10]) <= 30
    AND (f[11] = '' OR (regexp_full_match(regexp_replace(f[11], '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(regexp_replace(f[11], '^\s+|\s+$', '', 'g') AS DATE) IS NOT NULL))) AS is_valid
  FROM (SELECT file_name, received_at, string_split(regexp_replace(line, '\r$', ''), ',') AS f FROM csv_lines
        WHERE starts_with(file_name, 'incoming/dim_product_info/') AND line_no > 1)),
arrivals AS (SELECT DISTINCT file_name, received_at FROM csv_lines),
firsts AS (SELECT file_name, min(received_at) AS first_received_at FROM csv_lines GROUP BY file_name),
counts AS (SELECT file_name, received_at, count(*) AS data_lines, count(*) FILTER (WHERE is_valid) AS valid_lines,
                  count(*) FILTER (WHERE NOT is_valid) AS rejected_lines FROM checked GROUP BY 1, 2)
SELECT a.file_name, a.received_at, regexp_extract(a.file_name, '^incoming/([^/]+)/', 1) AS target_table,
       coalesce(c.data_lines, 0) AS data_lines, coalesce(c.valid_lines, 0) AS valid_lines,
       coalesce(c.rejected_lines, 0) AS rejected_lines, a.received_at > f.first_received_at AS repeat_delivery
FROM arrivals a JOIN firsts f ON a.file_name = f.file_name
LEFT JOIN counts c ON a.file_name = c.file_name AND a.received_at = c.received_at
