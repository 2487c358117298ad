"""Explicit schemas for the source tables. Readers never use schema inference."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.functions.money import MONEY_TYPE, QUANTITY_TYPE

# Ordered mapping of column name to Spark SQL type.
Schema = Mapping[str, str]

SOURCE_SCHEMAS: dict[str, Schema] = {
    # Code lists: product categories, payment methods and payment statuses, distinguished by `lista`.
    "dominio": {"id": "bigint", "lista": "string", "descricao": "string"},
    # The party master table and its subtypes: individuals and legal entities.
    "pessoa": {"id": "bigint"},
    "pessoa_fisica": {"id": "bigint", "nome": "string"},
    "pessoa_juridica": {"id": "bigint", "razao_social": "string"},
    "produto": {
        "id": "bigint",
        "id_categoria": "bigint",
        "id_fornecedor": "bigint",
        "nome": "string",
        "valor_venda": MONEY_TYPE,
        "valor_custo": MONEY_TYPE,
    },
    # Invoices, invoice lines and instalments.
    "nota_fiscal": {
        "id": "bigint",
        "numero_nf": "string",
        "valor": MONEY_TYPE,
        "data_venda": "date",
        "id_cliente": "bigint",
        "id_vendedor": "bigint",
        "id_forma_pagto": "bigint",
    },
    "item_nota_fiscal": {
        "id": "bigint",
        "id_nota_fiscal": "bigint",
        "id_produto": "bigint",
        "quantidade": QUANTITY_TYPE,
        "valor_unitario": QUANTITY_TYPE,
        "valor_venda_real": MONEY_TYPE,
    },
    "parcela": {
        "id": "bigint",
        "id_nota_fiscal": "bigint",
        "numero": "int",
        "valor": MONEY_TYPE,
        "vencimento": "date",
    },
    # Accounts receivable and accounts payable.
    "conta_receber": {
        "id": "bigint",
        "id_parcela": "bigint",
        "valor_original": MONEY_TYPE,
        "valor_atual": MONEY_TYPE,
        "data_recebimento": "date",
        "vencimento": "date",
        "id_forma_pagamento": "bigint",
        "id_situacao": "bigint",
    },
    "conta_pagar": {
        "id": "bigint",
        "documento": "string",
        "emissao": "date",
        "vencimento": "date",
        "data_pagamento": "date",
        "valor_original": MONEY_TYPE,
        "valor_atual": MONEY_TYPE,
        "id_forma_pagamento": "bigint",
        "id_situacao": "bigint",
        "descricao": "string",
    },
    # Customer master data and the transaction ledger, from two other systems. Both may contain duplicate ids.
    "clientes": {
        "id_cliente": "bigint",
        "nome": "string",
        "email": "string",
        "data_cadastro": "date",
        "pais": "string",
        "estado": "string",
        "telefone": "string",
    },
    "transacoes": {
        "id_transacao": "bigint",
        "valor": MONEY_TYPE,
        "data_transacao": "timestamp_ntz",
        "id_cliente": "bigint",
        "categoria_transacao": "string",
        "meio_pagamento": "string",
    },
}


def to_ddl(schema: Schema) -> str:
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


def conform_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Select only the schema's columns, in schema order, cast to their declared types."""
    return df.selectExpr(
        *(
            f"CAST(`{name}` AS {data_type}) AS `{name}`"
            for name, data_type in schema.items()
        )
    )


def create_empty_df(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer knows is empty."""
    null_exprs = ", ".join(
        f"CAST(NULL AS {data_type}) AS `{name}`" for name, data_type in schema.items()
    )
    return spark.sql(f"SELECT {null_exprs} LIMIT 0")


def create_literal_df(
    spark: SparkSession, schema: Schema, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame from a few rows of Python values, such as run metrics."""
    structs = [
        F.struct(
            *(
                F.lit(value).cast(data_type).alias(name)
                for value, (name, data_type) in zip(row, schema.items())
            )
        )
        for row in rows
    ]
    return (
        spark.range(1, numPartitions=1).select(F.inline(F.array(*structs)))
        if structs
        else create_empty_df(spark, schema)
    )
