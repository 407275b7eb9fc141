SELECT ID, record_id, received_at, count(*) OVER (PARTITION BY ID) AS versions,
       DATA, ESTADO, CAUSA_ACIDENTE, MORTOS
FROM clean_accidents JOIN (SELECT record_id, received_at FROM accident_records) USING (record_id)
WHERE ID IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ID ORDER BY received_at DESC, record_id DESC) = 1
