-- The accepted rows, the star and the slices after one full load, for other statements to build on.
WITH eligible AS (
    SELECT id, Nome, Tipo_Pessoa
    FROM (
        SELECT id, nome AS Nome, 'Pessoa Física' AS Tipo_Pessoa FROM pessoa_fisica
        UNION ALL
        SELECT id, razao_social, 'Pessoa Jurídica' FROM pessoa_juridica
    )
    WHERE id IN (SELECT id FROM pessoa)
    QUALIFY count(*) OVER (PARTITION BY id) = 1
),
codes AS (
    SELECT *, row_number() OVER (PARTITION BY lista ORDER BY id) AS place FROM dominio
),
DimCategoria (CategoriaKey, CategoriaID, Descricao) AS (
    SELECT place, id, descricao FROM codes WHERE lista = 'categoria'
),
DimFormaPagamento (FormaPagamentoKey, FormaPagamentoID, Descricao) AS (
    SELECT place, id, descricao FROM codes WHERE lista = 'forma_pagamento'
),
DimSituacaoTitulo (SituacaoTituloKey, SituacaoTituloID, Descricao) AS (
    SELECT place, id, descricao FROM codes WHERE lista = 'situacao_titulo'
),
DimCliente (ClienteKey, ClienteID, Nome, Tipo_Pessoa) AS (
    SELECT row_number() OVER (ORDER BY id), * FROM eligible WHERE id IN (SELECT id_cliente FROM nota_fiscal)
),
DimVendedor (VendedorKey, VendedorID, Nome) AS (
    SELECT row_number() OVER (ORDER BY id), id, nome
    FROM pessoa_fisica
    WHERE id IN (SELECT id_vendedor FROM nota_fiscal)
),
DimFornecedor (FornecedorKey, FornecedorID, Nome) AS (
    SELECT row_number() OVER (ORDER BY id), id, razao_social
    FROM (SELECT DISTINCT id_fornecedor AS id FROM produto WHERE id_fornecedor IS NOT NULL)
    LEFT JOIN pessoa_juridica USING (id)
),
DimProduto (ProdutoKey, ProdutoID, Nome, CategoriaKey, FornecedorKey, ValorCusto, ValorVenda) AS (
    SELECT row_number() OVER (ORDER BY id), id, produto.nome, CategoriaKey, FornecedorKey, valor_custo, valor_venda
    FROM produto
    LEFT JOIN DimCategoria ON CategoriaID = id_categoria
    LEFT JOIN DimFornecedor ON FornecedorID = id_fornecedor
),
DimNotaFiscal (NotaFiscalKey, NotaFiscalID, NumeroNF, ValorTotal, DateKey) AS (
    SELECT row_number() OVER (ORDER BY id), id, numero_nf, valor, strftime(data_venda, '%Y%m%d')::INT
    FROM nota_fiscal
),
DimParcela (ParcelaKey, ParcelaID, NotaFiscalID, NumeroParcela, ValorParcela, Vencimento, DateKey) AS (
    SELECT row_number() OVER (ORDER BY id), id, id_nota_fiscal, numero, valor, vencimento,
        coalesce(strftime(vencimento, '%Y%m%d')::INT, 19000101)
    FROM parcela
),
source_dates (table_name, column_name, id, dated) AS (
    SELECT 'nota_fiscal', 'data_venda', id, data_venda FROM nota_fiscal
    UNION ALL SELECT 'parcela', 'vencimento', id, vencimento FROM parcela
    UNION ALL SELECT 'conta_receber', 'vencimento', id, vencimento FROM conta_receber
    UNION ALL SELECT 'conta_receber', 'data_recebimento', id, data_recebimento FROM conta_receber
    UNION ALL SELECT 'conta_pagar', 'emissao', id, emissao FROM conta_pagar
    UNION ALL SELECT 'conta_pagar', 'vencimento', id, vencimento FROM conta_pagar
    UNION ALL SELECT 'conta_pagar', 'data_pagamento', id, data_pagamento FROM conta_pagar
),
DimTempo (DateKey, Data, Dia, Mes, Ano, NomeMes, NomeDiaSemana, Trimestre, SeFimSemana) AS (
    SELECT strftime(d, '%Y%m%d')::INT, d, day(d)::INT, month(d)::INT, year(d)::INT,
        ['Janeiro', 'Fevereiro', 'Março', 'Abril', 'Maio', 'Junho', 'Julho', 'Agosto', 'Setembro',
         'Outubro', 'Novembro', 'Dezembro'][month(d)],
        ['Segunda-feira', 'Terça-feira', 'Quarta-feira', 'Quinta-feira', 'Sexta-feira', 'Sábado',
         'Domingo'][isodow(d)],
        quarter(d)::INT, isodow(d) >= 6
    FROM (
        SELECT unnest(generate_series(min(dated), max(dated), INTERVAL 1 DAY))::DATE AS d FROM source_dates
        UNION
        SELECT DATE '1900-01-01'
    )
),
sales AS (
    SELECT line.id AS ItemID, invoice.id AS NotaFiscalID, produto.id AS ProdutoID, CategoriaID,
        id_cliente AS ClienteID, id_vendedor AS VendedorID, id_forma_pagto AS FormaPagamentoID,
        data_venda AS DataVenda, strftime(data_venda, '%Y%m%d')::INT AS DateKey,
        year(data_venda)::INT AS Ano, month(data_venda)::INT AS Mes,
        numero_nf AS NumeroNF, quantidade AS Quantidade, valor_unitario AS ValorUnitario,
        valor_venda_real AS ValorVendaReal,
        valor_custo::DECIMAL(19, 2) * line.quantidade AS exact_cost,
        TRY_CAST(round(exact_cost, 2) AS DECIMAL(18, 2)) AS ValorCustoTotal,
        TRY_CAST(round(valor_venda_real - exact_cost, 2) AS DECIMAL(18, 2)) AS MargemBruta
    FROM item_nota_fiscal AS line
    JOIN nota_fiscal AS invoice ON invoice.id = id_nota_fiscal
    JOIN produto ON produto.id = id_produto
    LEFT JOIN DimCategoria ON CategoriaID = id_categoria
    WHERE line.quantidade IS NOT NULL AND valor_unitario IS NOT NULL AND valor_venda_real IS NOT NULL
        AND data_venda IS NOT NULL
        AND id_cliente IN (SELECT id FROM eligible)
        AND id_vendedor IN (SELECT id FROM pessoa_fisica)
        AND id_forma_pagto IN (SELECT id FROM dominio WHERE lista = 'forma_pagamento')
),
receivables AS (
    SELECT title.id AS RecebimentoID, id_parcela AS ParcelaID, invoice.id AS NotaFiscalID,
        id_cliente AS ClienteID, Tipo_Pessoa, id_forma_pagamento, id_situacao,
        data_venda AS DataVenda, title.vencimento AS DataVencimento, data_recebimento AS DataRecebimento,
        strftime(title.vencimento, '%Y%m%d')::INT AS DataVencimentoKey,
        strftime(data_recebimento, '%Y%m%d')::INT AS DataRecebimentoKey,
        valor_original AS ValorOriginal, valor_atual AS ValorAtual,
        CASE WHEN data_recebimento IS NOT NULL THEN valor_atual END AS ValorRecebido,
        (data_recebimento - title.vencimento)::INT AS DiasEmAtraso
    FROM conta_receber AS title
    JOIN parcela ON parcela.id = id_parcela
    JOIN nota_fiscal AS invoice ON invoice.id = id_nota_fiscal
    JOIN eligible ON eligible.id = id_cliente
    WHERE title.vencimento IS NOT NULL AND valor_original IS NOT NULL AND valor_atual IS NOT NULL
),
payables AS (
    SELECT id AS PagamentoID, documento AS Documento, id_forma_pagamento, id_situacao,
        vencimento AS DataVencimento, data_pagamento AS DataPagamento,
        strftime(emissao, '%Y%m%d')::INT AS DataEmissaoKey,
        strftime(vencimento, '%Y%m%d')::INT AS DataVencimentoKey,
        strftime(data_pagamento, '%Y%m%d')::INT AS DataPagamentoKey,
        valor_original AS ValorOriginal, valor_atual AS ValorAtual,
        CASE WHEN data_pagamento IS NOT NULL THEN valor_atual END AS ValorPago,
        (data_pagamento - vencimento)::INT AS DiasEmAtraso
    FROM conta_pagar
    WHERE emissao IS NOT NULL AND vencimento IS NOT NULL AND valor_original IS NOT NULL AND valor_atual IS NOT NULL
),
FatoVendas AS (
    SELECT row_number() OVER (ORDER BY ItemID) AS VendasKey, ItemID, sales.DateKey, ProdutoKey, ClienteKey,
        VendedorKey, FormaPagamentoKey, NotaFiscalKey, sales.NumeroNF, Quantidade, ValorUnitario,
        ValorVendaReal, ValorCustoTotal, MargemBruta
    FROM sales
    JOIN DimProduto USING (ProdutoID)
    JOIN DimCliente USING (ClienteID)
    JOIN DimVendedor USING (VendedorID)
    JOIN DimFormaPagamento USING (FormaPagamentoID)
    JOIN DimNotaFiscal USING (NotaFiscalID)
),
FatoRecebimentos AS (
    SELECT row_number() OVER (ORDER BY RecebimentoID) AS RecebimentoKey, RecebimentoID, ParcelaKey, ClienteKey,
        FormaPagamentoKey, SituacaoTituloKey, NotaFiscalKey, DataVencimentoKey, DataRecebimentoKey,
        ValorOriginal, ValorAtual, ValorRecebido, DiasEmAtraso
    FROM receivables
    JOIN DimNotaFiscal USING (NotaFiscalID)
    JOIN DimParcela USING (ParcelaID)
    JOIN DimCliente USING (ClienteID)
    LEFT JOIN DimFormaPagamento ON FormaPagamentoID = id_forma_pagamento
    LEFT JOIN DimSituacaoTitulo ON SituacaoTituloID = id_situacao
),
FatoPagamentos AS (
    SELECT row_number() OVER (ORDER BY PagamentoID) AS FatoPagamentosKey, PagamentoID, Documento,
        FormaPagamentoKey, SituacaoTituloKey, DataEmissaoKey, DataVencimentoKey, DataPagamentoKey,
        ValorOriginal, ValorAtual, ValorPago, DiasEmAtraso
    FROM payables
    LEFT JOIN DimFormaPagamento ON FormaPagamentoID = id_forma_pagamento
    LEFT JOIN DimSituacaoTitulo ON SituacaoTituloID = id_situacao
),
purchase_days AS (
    SELECT ClienteID, DataVenda AS Dia, sum(ValorVendaReal) AS ValorDia, count(*) AS line_count,
        count(DISTINCT ProdutoID) AS products
    FROM sales
    GROUP BY ALL
),
targets AS (
    SELECT today.ClienteID, today.Dia, today.ValorDia, today.line_count,
        (count(*) FILTER (later.Dia - today.Dia BETWEEN 1 AND 90) > 0)::INT AS Recompra90Dias,
        sum(later.ValorDia) FILTER (later.Dia - today.Dia BETWEEN 1 AND 30) AS ValorProximos30Dias
    FROM purchase_days AS today
    JOIN purchase_days AS later USING (ClienteID)
    GROUP BY ALL
),
recompra AS (
    SELECT ClienteKey, DateKey, DataVenda, ValorVendaReal AS Valor, Recompra90Dias
    FROM sales
    JOIN DimCliente USING (ClienteID)
    JOIN targets ON targets.ClienteID = sales.ClienteID AND Dia = DataVenda
),
atrasos AS (
    SELECT fact.* EXCLUDE (RecebimentoKey, ValorOriginal, ValorAtual, ValorRecebido, DiasEmAtraso),
        DataVencimento, DataRecebimento, fact.ValorOriginal, fact.ValorAtual, fact.ValorRecebido,
        fact.DiasEmAtraso, coalesce(fact.DiasEmAtraso > 30, false)::INT AS Atraso30Dias
    FROM FatoRecebimentos AS fact
    JOIN receivables USING (RecebimentoID)
),
valor_30dias AS (
    SELECT ClienteKey, Dia, ValorDia, ValorProximos30Dias
    FROM targets
    JOIN DimCliente USING (ClienteID)
    WHERE ValorProximos30Dias IS NOT NULL
),
slice_rows (slice_name, ClienteKey, slice_date, amount, target, ano, mes) AS (
    SELECT *, year(DataVenda)::INT, month(DataVenda)::INT
    FROM (
        SELECT 'recompra', ClienteKey, DataVenda, Valor, Recompra90Dias FROM recompra
        UNION ALL SELECT 'atrasos', ClienteKey, DataVencimento, ValorOriginal, Atraso30Dias FROM atrasos
        UNION ALL SELECT 'valor_30dias', * FROM valor_30dias
    )
)
