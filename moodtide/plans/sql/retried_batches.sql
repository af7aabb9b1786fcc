WITH c AS (SELECT *, count(*) AS n FROM weight_log GROUP BY ALL)
SELECT batch_id, count(*) AS rows, CAST(max(n) AS INTEGER) AS copies FROM c GROUP BY batch_id HAVING max(n) > 1
