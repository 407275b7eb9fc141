-- The fields of every accident report as the analyses read them.
SELECT record_id, received_at, as_bigint(id) AS accident_id, as_date(data_inversa) AS accident_date,
       as_time(horario) AS clock, upper(tidy(uf)) AS estado, upper(tidy(municipio)) AS cidade,
       tidy(br) AS br, as_decimal(km) AS km,
       as_decimal(latitude) AS latitude, as_decimal(longitude) AS longitude,
       lower(tidy(causa_acidente)) AS cause,
       coalesce(causa_acidente ILIKE '%falhas mec%', false) AS mechanical,
       lower(tidy(tipo_acidente)) AS crash_kind, lower(tidy(condicao_metereologica)) AS weather,
       lower(tidy(tipo_pista)) AS lanes, lower(tidy(fase_dia)) AS day_phase,
       as_int(mortos)::BIGINT AS dead, as_int(feridos)::BIGINT AS injured
FROM accident_records
