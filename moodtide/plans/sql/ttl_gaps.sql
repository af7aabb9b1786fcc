WITH t AS (SELECT DISTINCT written_at AS a FROM weight_log),
p AS (SELECT a, lead(a) OVER (ORDER BY a) AS b FROM t)
SELECT a + INTERVAL 300 SECOND AS empty_from, b AS empty_until,
       CAST(trunc((epoch_us(b) - epoch_us(a + INTERVAL 300 SECOND)) / 1000000) AS BIGINT) AS seconds
FROM p WHERE b > a + INTERVAL 300 SECOND
