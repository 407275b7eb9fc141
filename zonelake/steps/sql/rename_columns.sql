SELECT
    record_id AS RECORD_ID,
    id AS ID,
    data_inversa AS DATA,
    dia_semana AS DIA_SEMANA,
    horario AS HORARIO,
    uf AS ESTADO,
    br AS BR,
    km AS KM,
    municipio AS CIDADE,
    causa_acidente AS CAUSA_ACIDENTE,
    tipo_acidente AS TIPO_ACIDENTE,
    classificacao_acidente AS CLASSIFICACAO_ACIDENTE,
    fase_dia AS FASE_DIA,
    sentido_via AS SENTIDO_VIA,
    condicao_metereologica AS CONDICAO_METEREOLOGICA,
    tipo_pista AS TIPO_PISTA,
    tracado_via AS TRACADO_VIA,
    uso_solo AS USO_SOLO,
    pessoas AS PESSOAS,
    mortos AS MORTOS,
    feridos_leves AS FERIDOS_LEVES,
    feridos_graves AS FERIDOS_GRAVES,
    ilesos AS ILESOS,
    ignorados AS IGNORADOS,
    feridos AS FERIDOS,
    veiculos AS VEICULOS,
    latitude AS LATITUDE,
    longitude AS LONGITUDE,
    regional AS REGIONAL,
    delegacia AS DELEGACIA,
    uop AS UOP,
    received_at AS RECEIVED_AT
FROM accident_records
