-- Typed sales rows, for DuckDB: the typing of the raw export that every sales report starts from.
-- Prices: commas become points, then decimal; quantity: decimal, truncated toward zero.
-- Order time: first format that parses; digit counts follow the pattern letters exactly
-- (doubled letters two digits, single letters one or two), so each format is guarded by its shape.
WITH typed AS (
    SELECT *,
        TRY_CAST(replace(unit_price, ',', '.') AS DECIMAL(18,4)) AS unit_price_f,
        TRY_CAST(replace(total_price, ',', '.') AS DECIMAL(18,4)) AS total_price_f,
        CAST(trunc(TRY_CAST(trim(quantity) AS DECIMAL(38,10))) AS INTEGER) AS quantity_i,
        coalesce(
            CASE WHEN regexp_full_match(order_date || ' ' || order_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                 THEN try_strptime(order_date || ' ' || order_time, '%Y-%m-%d %H:%M:%S') END,
            CASE WHEN regexp_full_match(order_date || ' ' || order_time, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}')
                 THEN try_strptime(order_date || ' ' || order_time, '%d/%m/%Y %H:%M:%S') END,
            CASE WHEN regexp_full_match(order_date || ' ' || order_time, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}')
                 THEN try_strptime(order_date || ' ' || order_time, '%m/%d/%Y %H:%M:%S') END,
            CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 THEN try_strptime(order_date, '%Y-%m-%d') END,
            CASE WHEN regexp_full_match(order_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                 THEN try_strptime(order_date, '%d/%m/%Y') END,
            CASE WHEN regexp_full_match(order_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                 THEN try_strptime(order_date, '%m/%d/%Y') END
        ) AS order_ts
    FROM pizza_sales
), sales AS (
    SELECT *,
        CAST(coalesce(total_price_f, unit_price_f * quantity_i) AS DECIMAL(38,4)) AS amount,
        CAST(order_ts AS DATE) AS order_date_std,
        CAST(hour(order_ts) AS INTEGER) AS order_hour
    FROM typed
), valid AS (
    SELECT * FROM sales WHERE order_ts IS NOT NULL AND amount IS NOT NULL
)
