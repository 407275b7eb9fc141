FROM filter_active WHERE status = 'FINALIZADO'
