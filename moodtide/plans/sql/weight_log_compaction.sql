WITH bw AS (
    SELECT feel, batch_id, sum(weight) AS weight, max(written_at) AS written_at
    FROM (SELECT DISTINCT * FROM weight_log) GROUP BY feel, batch_id
),
newest AS (SELECT feel, arg_max(batch_id, (written_at, batch_id)) AS nb FROM bw GROUP BY feel),
now AS (SELECT max(written_at) AS t FROM weight_log)
SELECT DISTINCT w.feel, w.weight, w.year, w.month, w.day, w.hour, w.written_at, w.batch_id
FROM weight_log w JOIN newest n USING (feel), now
WHERE w.written_at > now.t - INTERVAL 300 SECOND OR w.batch_id = n.nb
