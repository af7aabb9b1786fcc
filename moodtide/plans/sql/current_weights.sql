WITH now AS (SELECT max(written_at) AS t FROM weight_log),
v AS (SELECT DISTINCT w.* FROM weight_log w, now WHERE w.written_at > now.t - INTERVAL 300 SECOND AND w.written_at <= now.t),
bw AS (SELECT feel, batch_id, sum(weight) AS weight, max(written_at) AS written_at FROM v GROUP BY feel, batch_id)
SELECT feel, CAST(arg_max(weight, (written_at, batch_id)) AS BIGINT) AS weight, max(written_at) AS written_at
FROM bw GROUP BY feel
