SELECT * FROM recompra
