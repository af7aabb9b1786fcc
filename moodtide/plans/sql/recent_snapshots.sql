WITH d AS (SELECT client_id, tick, min(payload) AS payload FROM subscriber_feed GROUP BY ALL),
r AS (SELECT client_id, tick, CAST(row_number() OVER (PARTITION BY client_id ORDER BY tick DESC) AS INTEGER) AS pos, payload FROM d)
SELECT * FROM r WHERE pos <= 50
