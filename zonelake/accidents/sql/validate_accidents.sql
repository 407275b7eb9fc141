WITH counted AS (
    SELECT *, [as_int(pessoas), as_int(mortos), as_int(feridos), as_int(ilesos), as_int(ignorados),
               as_int(veiculos)] AS counts
    FROM accident_records
), tested AS (
    SELECT record_id, as_bigint(id) IS NULL AS bad_id, as_date(data_inversa) IS NULL AS bad_date,
           as_time(horario) IS NULL AS bad_time,
           uf IS NULL OR NOT regexp_full_match(strip(uf), '[A-Za-z]{2}') AS bad_state,
           len([number FOR number IN counts IF number >= 0]) < 6 AS bad_count,
           NOT bad_count AND counts[1] <> list_sum(counts[2:5]) AS people_mismatch
    FROM counted
)
SELECT record_id, rule
FROM tested UNPIVOT (is_broken FOR rule IN (COLUMNS(* EXCLUDE (record_id))))
WHERE is_broken
