SELECT feel, max(written_at) AS last_written_at, max(written_at) + INTERVAL 300 SECOND AS expires_at,
       (SELECT max(written_at) FROM weight_log) < max(written_at) + INTERVAL 300 SECOND AS visible
FROM weight_log GROUP BY feel
