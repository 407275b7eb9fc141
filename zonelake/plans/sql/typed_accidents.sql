-- The rows of all trusted accident deliveries with their declared types.
SELECT * REPLACE (
    as_bigint(ID) AS ID, as_date(DATA) AS DATA, as_int(PESSOAS) AS PESSOAS, as_int(MORTOS) AS MORTOS,
    as_int(ILESOS) AS ILESOS, as_int(FERIDOS) AS FERIDOS, as_int(VEICULOS) AS VEICULOS,
    as_int(MES) AS MES)
FROM trusted_accidents
