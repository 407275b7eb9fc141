FROM filter_active WHERE data_atualizacao >= DATE '2025-09-01' AND data_atualizacao < DATE '2026-09-01'
