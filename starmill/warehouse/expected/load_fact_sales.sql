SELECT * FROM FatoVendas
