SELECT id_item, fk_produto, nome, quantidade FROM itens_produtos JOIN produtos ON id_produto = fk_produto
