FROM ordem_de_servicos WHERE ativo = 1
