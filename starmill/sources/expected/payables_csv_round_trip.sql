SELECT * FROM conta_pagar
