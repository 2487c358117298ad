SELECT * FROM valor_30dias
