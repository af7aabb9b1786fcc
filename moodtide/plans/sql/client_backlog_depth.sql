SELECT client_id, count(DISTINCT tick) AS ticks, CAST(greatest(count(DISTINCT tick) - 50, 0) AS BIGINT) AS dropped,
       min(tick) AS first_tick, max(tick) AS last_tick, max(epoch_us(enqueued_at) - epoch_us(tick)) / 1000000.0 AS max_delay_s
FROM subscriber_feed GROUP BY client_id
