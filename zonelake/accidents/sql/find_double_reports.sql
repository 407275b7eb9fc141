WITH timed AS (SELECT *, epoch(accident_date + clock)::BIGINT AS moment FROM accident_facts)
SELECT a.record_id AS record_a, b.record_id AS record_b, abs(a.moment - b.moment) AS seconds_apart,
       abs(a.km - b.km)::DOUBLE AS km_apart
FROM timed a JOIN timed b USING (estado, br)
WHERE a.record_id < b.record_id AND a.accident_id <> b.accident_id
  AND abs(a.km - b.km) <= 0.5 AND abs(a.moment - b.moment) <= 600
