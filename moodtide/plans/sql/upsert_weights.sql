WITH bw AS (
    SELECT feel, batch_id, sum(weight) AS weight, max(written_at) AS written_at
    FROM (SELECT DISTINCT * FROM weight_log) GROUP BY feel, batch_id
)
SELECT feel, CAST(arg_max(weight, (written_at, batch_id)) AS BIGINT) AS weight, max(written_at) AS written_at,
       arg_max(batch_id, (written_at, batch_id)) AS batch_id
FROM bw GROUP BY feel
