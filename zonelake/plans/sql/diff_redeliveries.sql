WITH contents AS (
    SELECT object_key, delivered_at, content, count(*) AS times
    FROM raw_lines
    WHERE object_key LIKE 'analise/%' AND object_key ILIKE '%.csv'
    GROUP BY ALL
), versions AS (
    SELECT *, lag(object_key) OVER file AS previous_key, lag(delivered_at) OVER file AS previous_at
    FROM (SELECT DISTINCT object_key, delivered_at FROM contents)
    WINDOW file AS (PARTITION BY string_split(object_key, '/')[-1] ORDER BY delivered_at, object_key)
), compared AS (
    SELECT v.object_key, v.delivered_at, previous_at,
           sum(if((c.object_key, c.delivered_at) = (previous_key, previous_at), times, 0)) AS earlier,
           sum(times) - earlier AS later
    FROM versions v JOIN contents c
      ON (c.object_key, c.delivered_at) = (v.object_key, v.delivered_at)
      OR (c.object_key, c.delivered_at) = (previous_key, previous_at)
    WHERE previous_at IS NOT NULL
    GROUP BY v.object_key, v.delivered_at, previous_at, content
)
SELECT object_key, delivered_at, previous_at, sum(least(earlier, later))::BIGINT AS lines_kept,
       sum(greatest(later - earlier, 0))::BIGINT AS lines_added,
       sum(greatest(earlier - later, 0))::BIGINT AS lines_removed
FROM compared
GROUP BY ALL
