WITH d AS (SELECT DISTINCT * FROM posts),
k AS (SELECT timezone('UTC', created_at) AS c, arrived_at, epoch_us(arrived_at) - epoch_us(created_at) AS lag FROM d)
SELECT CAST(year(c) AS INTEGER) AS year, CAST(month(c) AS INTEGER) AS month, CAST(day(c) AS INTEGER) AS day,
       CAST(hour(c) AS INTEGER) AS hour,
       count(arrived_at) AS posts, count(*) FILTER (WHERE lag > 60000000) AS late, count(*) FILTER (WHERE lag < 0) AS early,
       CAST(trunc(max(lag) / 1000000) AS BIGINT) AS max_lag_s, count(*) FILTER (WHERE arrived_at IS NULL) AS no_arrival
FROM k GROUP BY ALL
