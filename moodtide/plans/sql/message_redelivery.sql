WITH m AS (SELECT shard, msg_offset, count(*) AS n FROM post_messages GROUP BY ALL)
SELECT shard, count(*) AS messages, CAST(sum(n) AS BIGINT) AS reads, count(*) FILTER (WHERE n > 1) AS reread FROM m GROUP BY shard
