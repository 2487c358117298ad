SELECT * FROM FatoPagamentos
