SELECT * FROM FatoRecebimentos
