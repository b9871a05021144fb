WITH v AS (
  SELECT 'orders' AS feed, order_date AS value FROM order_rows
  UNION ALL SELECT 'returns', return_date FROM return_rows
)
SELECT feed, CASE
    WHEN value IS NULL THEN 'null'
    WHEN regexp_full_match(value, '[ \t\n\x0B\f\r\x{00A0}]*') THEN 'blank'
    WHEN regexp_full_match(value, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND CASE WHEN regexp_full_match(value, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(value, '%Y-%m-%d') AS DATE) END IS NOT NULL THEN 'iso'
    WHEN regexp_full_match(value, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN 'iso_impossible'
    WHEN CASE WHEN regexp_full_match(regexp_replace(value, '^[ \t\n\x0B\f\r\x{00A0}]+|[ \t\n\x0B\f\r\x{00A0}]+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(regexp_replace(value, '^[ \t\n\x0B\f\r\x{00A0}]+|[ \t\n\x0B\f\r\x{00A0}]+$', '', 'g'), '%Y-%m-%d') AS DATE) END IS NOT NULL THEN 'padded'
    WHEN regexp_full_match(value, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN 'unpadded'
    WHEN regexp_full_match(value, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN 'day_first'
    WHEN regexp_full_match(value, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN 'with_time'
    ELSE 'other' END AS format, count(*) AS lines FROM v GROUP BY 1, 2
