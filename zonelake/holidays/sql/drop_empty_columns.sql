WITH sources AS (
    SELECT source_key, count(*) AS row_count,
           list_zip(['data_feriado', 'dia', 'tipo', 'descricao', 'estado', 'codigo_municipio'],
                    [count(data_feriado), count(dia), count(tipo), count(descricao), count(estado),
                     count(codigo_municipio)]) AS counts
    FROM holiday_records
    GROUP BY source_key
)
SELECT source_key, row_count, [entry[1] FOR entry IN counts IF entry[2] > 0] AS kept_columns,
       [entry[1] FOR entry IN counts IF entry[2] = 0] AS dropped_columns
FROM sources
