"""Source key checks for duplicates, referential integrity, consistency and skew."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.functions.money import coalesce_amount
from starmill.operators.joins import union_all
from starmill.operators.repeats import find_duplicate_rows, find_duplicate_candidates
from starmill.operators.sketches import group_by_shard
from starmill.sources.operational import (
    CATEGORIES,
    PAYMENT_FORMS,
    TITLE_STATUSES,
    Sources,
)
from starmill.sources.schemas import SOURCE_SCHEMAS
from starmill.warehouse import members

# Columns that should uniquely identify a row, regardless of its assigned id.
BUSINESS_KEYS = {
    "clientes": ("id_cliente",),
    "transacoes": ("id_transacao",),
    "nota_fiscal": ("numero_nf",),
    "parcela": ("id_nota_fiscal", "numero"),
    "conta_receber": ("id_parcela",),
    "conta_pagar": ("documento",),
}

# Maps each table's foreign key columns to the source table or code list they reference.
FOREIGN_KEYS = {
    "pessoa_fisica": {"id": "pessoa"},
    "pessoa_juridica": {"id": "pessoa"},
    "produto": {"id_categoria": CATEGORIES, "id_fornecedor": "pessoa_juridica"},
    "nota_fiscal": {
        "id_cliente": "pessoa",
        "id_vendedor": "pessoa_fisica",
        "id_forma_pagto": PAYMENT_FORMS,
    },
    "item_nota_fiscal": {"id_nota_fiscal": "nota_fiscal", "id_produto": "produto"},
    "parcela": {"id_nota_fiscal": "nota_fiscal"},
    "conta_receber": {
        "id_parcela": "parcela",
        "id_forma_pagamento": PAYMENT_FORMS,
        "id_situacao": TITLE_STATUSES,
    },
    "conta_pagar": {"id_forma_pagamento": PAYMENT_FORMS, "id_situacao": TITLE_STATUSES},
}

# Columns where a catch-all customer or a high-volume product would cause skew.
SKEW_PRONE_COLUMNS = {
    "item_nota_fiscal": "id_produto",
    "nota_fiscal": "id_cliente",
    "transacoes": "id_cliente",
}

LINE_DEDUP_COLUMNS = (
    "id_nota_fiscal",
    "id_produto",
    "quantidade",
    "valor_unitario",
    "valor_venda_real",
)
BILL_DEDUP_COLUMNS = ("documento", "emissao", "vencimento", "valor_original")


def find_duplicate_keys(sources: Sources) -> DataFrame:
    """Return each duplicate business key with its row count and number of distinct rows, ignoring ids."""

    def select_key_and_content(table: str, key_columns: tuple[str, ...]) -> DataFrame:
        content_exprs = [
            f"string({column})"
            for column in list(SOURCE_SCHEMAS[table])[1:]
            if column not in key_columns
        ]
        return (
            sources[table]
            .where(" AND ".join(f"{column} IS NOT NULL" for column in key_columns))
            .selectExpr(
                f"'{table}' AS table_name",
                f"concat_ws('/', {', '.join(key_columns)}) AS key_value",
                f"array({', '.join(content_exprs)}) AS content",
            )
        )

    keyed_df = union_all(
        select_key_and_content(table, key_columns)
        for table, key_columns in BUSINESS_KEYS.items()
    )
    return (
        find_duplicate_candidates(keyed_df, ["table_name", "key_value"])
        .groupBy("table_name", "key_value", "content")
        .count()
        .groupBy("table_name", "key_value")
        .agg(F.sum("count").alias("row_count"), F.count("*").alias("variants"))
        .where("row_count > 1")
    )


def find_orphan_references(sources: Sources) -> DataFrame:
    """Return each foreign key value with no parent row, with the count and lowest id of the referencing rows.

    One scan per table covers all its foreign keys, and values are aggregated before the anti join.
    Rows identify the foreign key column (`link`) and referenced table (`target`) by index instead of by name.
    """
    fk_columns = [
        (table, column) for table, columns in FOREIGN_KEYS.items() for column in columns
    ]
    targets = sorted({FOREIGN_KEYS[table][column] for table, column in fk_columns})

    def unpivot_foreign_keys(table: str) -> DataFrame:
        stack_args = ", ".join(
            f"{fk_columns.index((table, column))}, {targets.index(target)}, {column}"
            for column, target in FOREIGN_KEYS[table].items()
        )
        return sources[table].selectExpr(
            "id",
            f"stack({len(FOREIGN_KEYS[table])}, {stack_args}) AS (link, target, missing_id)",
        )

    def select_target_ids(target: str) -> DataFrame:
        target_df = (
            sources[target] if target in SOURCE_SCHEMAS else sources.code_list(target)
        )
        return target_df.selectExpr(
            f"{targets.index(target)} AS target", "id AS missing_id"
        )

    table_names, column_names = (
        F.lit(list(names))[F.col("link")] for names in zip(*fk_columns)
    )
    return (
        union_all(map(unpivot_foreign_keys, FOREIGN_KEYS))
        .where("missing_id IS NOT NULL")
        .groupBy("link", "target", "missing_id")
        .agg(F.count("*").alias("row_count"), F.min("id").alias("first_id"))
        .join(
            union_all(map(select_target_ids, targets)), ["missing_id", "target"], "anti"
        )
        .select(
            table_names.alias("table_name"),
            column_names.alias("column_name"),
            "missing_id",
            "row_count",
            "first_id",
        )
    )


def find_ineligible_persons(sources: Sources) -> DataFrame:
    """Return persons who are ineligible as customers, with the first failed check and affected invoice totals."""
    invoice_totals_df = (
        sources["nota_fiscal"]
        .groupBy(F.col("id_cliente").alias("id"))
        .agg(F.count("*").alias("invoices"), F.sum("valor").alias("amount"))
    )
    problem_expr = (
        F.when(F.expr("is_natural AND is_legal"), "both_kinds")
        .when(F.expr("NOT is_natural AND NOT is_legal"), "no_kind")
        .otherwise("not_in_pessoa")
    )
    ineligible_df = members.consolidate_persons(sources).where(
        ~members.is_eligible_customer()
    )
    return ineligible_df.join(invoice_totals_df, "id", "left").select(
        "id",
        problem_expr.alias("problem"),
        "nome",
        "razao_social",
        F.expr("coalesce(invoices, 0) AS invoices"),
        coalesce_amount("amount").alias("amount"),
    )


def find_duplicate_lines(lines_df: DataFrame) -> DataFrame:
    """Return lines that duplicate an earlier line of the same invoice, numbered per original."""
    return find_duplicate_rows(
        lines_df.where("id_nota_fiscal IS NOT NULL"), LINE_DEDUP_COLUMNS
    ).selectExpr(
        "id AS ItemID",
        "original_id",
        "copy_number",
        "id_nota_fiscal AS NotaFiscalID",
        "valor_venda_real AS ValorVendaReal",
    )


def find_duplicate_bills(bills_df: DataFrame) -> DataFrame:
    """Return bills that duplicate an earlier bill's document, dates and amount, numbered per original."""
    return find_duplicate_rows(
        bills_df.where("documento IS NOT NULL"), BILL_DEDUP_COLUMNS
    ).selectExpr(
        "id AS PagamentoID",
        "original_id",
        "copy_number",
        "documento AS Documento",
        "valor_original AS ValorOriginal",
    )


def find_hot_keys(sources: Sources, share: float = 0.01) -> DataFrame:
    """Return ids that account for roughly `share` or more of their table's rows, in one scan without shuffling ids.

    A frequent-items sketch with m counters has an error below 3.5/m of the row count. Here that is
    under a tenth of `share`, so a threshold of 0.75 * `share` includes every id at or above `share`
    and none below half of it.
    """
    num_counters = round(40 / share)
    top_k = round(2 / share)
    ids_df = union_all(
        sources[table].selectExpr(f"'{table}' AS table_name", f"{column} AS id")
        for table, column in SKEW_PRONE_COLUMNS.items()
    )
    top_k_df = (
        group_by_shard(ids_df.where("id IS NOT NULL"), "table_name")
        .agg(
            F.expr(f"approx_top_k_accumulate(id, {num_counters}) AS sketch"),
            F.count("*").alias("row_count"),
        )
        .groupBy("table_name")
        .agg(
            F.expr(
                f"approx_top_k_estimate(approx_top_k_combine(sketch, {num_counters}), {top_k}) AS top"
            ),
            F.sum("row_count").alias("total_rows"),
        )
    )
    candidates_df = top_k_df.selectExpr(
        "table_name", "inline(top) AS (dominant_id, estimated_rows)", "total_rows"
    )
    return candidates_df.where(
        F.col("estimated_rows") >= F.col("total_rows") * share * 0.75
    )
