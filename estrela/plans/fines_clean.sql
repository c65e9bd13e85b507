-- needs: fines_valid
SELECT _id, mes, ano, uf, descricao_infracao, escopo_autuacao, quantidade FROM fines_valid
