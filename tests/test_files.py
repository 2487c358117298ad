"""Tests for CSV datasets and the month-partitioned data lake."""

from datetime import date
from itertools import product

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from starmill.slices.ingest import ingest_titles
from starmill.sources.csv_files import read_csv, write_csv
from starmill.sources.lake import MonthlyDataset
from tests.support import (
    list_data_files,
    create_df,
    settings,
    collect_sorted,
    write_parquet_file,
)

TEXT_SCHEMA = {"first": "string", "id": "int", "last": "string"}
DATED_SCHEMA = {"day": "date", "id": "int"}


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    tokens = [
        "",
        "a",
        " ",
        ",",
        '"',
        "\\",
        "\n",
        "\r",
        "\t",
        "#",
        "NULL",
        "é🛒",
        "\x00",
        "\N{BYTE ORDER MARK}",
    ]
    texts = [None, "x" * 50_000, *map("".join, product(tokens, repeat=3))]
    df = create_df(
        spark, TEXT_SCHEMA, [(text, index, text) for index, text in enumerate(texts)]
    )
    write_csv(df, str(tmp_path / "csv"))
    assert collect_sorted(
        read_csv(spark, str(tmp_path / "csv"), TEXT_SCHEMA, free_text=True)
    ) == collect_sorted(df)


@pytest.mark.parametrize(
    "content", ["last,id,first\na,1,b\n", "first,id\na,1\n", "first,id,last\na,one,b\n"]
)
@pytest.mark.parametrize("free_text", [False, True])
def test_read_csv_rejects_invalid_header_or_value(spark, tmp_path, content, free_text):
    (tmp_path / "data.csv").write_text(content)
    with pytest.raises((PySparkException, Py4JJavaError)):
        read_csv(spark, str(tmp_path), TEXT_SCHEMA, free_text).select("id").collect()


@pytest.mark.parametrize("target", [".", "notes.txt"])
def test_export_does_not_overwrite_unrelated_files(spark, tmp_path, target):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        write_csv(spark.range(1), str(tmp_path / target))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_overwrites_only_partitions_present_in_batch(spark, tmp_path):
    lake = MonthlyDataset(spark, str(tmp_path), DATED_SCHEMA, "day")
    lake.replace_months(
        create_df(
            spark,
            DATED_SCHEMA,
            [("2024-01-31", 1), ("2024-02-01", 2), ("2024-02-02", 3), (None, 4)],
        )
    )
    (january_file,) = (
        name
        for name in list_data_files(tmp_path)
        if name.startswith("ano=2024/mes=01/")
    )

    lake.replace_months(create_df(spark, DATED_SCHEMA, [("2024-02-20", 5)]))
    files = list_data_files(tmp_path)
    lake.replace_months(create_df(spark, DATED_SCHEMA, []))
    assert january_file in files and list_data_files(tmp_path) == files
    assert collect_sorted(lake.read(), "ano", "mes", "id") == [
        (2024, 1, 1),
        (2024, 2, 5),
    ]


def test_empty_batch_writes_no_file_to_a_new_lake(spark, tmp_path):
    lake = MonthlyDataset(spark, str(tmp_path / "lake"), DATED_SCHEMA, "day")
    assert lake.read().isEmpty()
    lake.replace_months(create_df(spark, DATED_SCHEMA, []))
    assert not [path for path in tmp_path.rglob("*") if path.is_file()]
    assert lake.read().columns == ["day", "id", "ano", "mes"] and lake.read().isEmpty()


def test_append_ignores_temporary_files_from_killed_job(spark, tmp_path):
    write_parquet_file(
        tmp_path / "_temporary/0/task_1_0000_m_000000/ano=2024/mes=01/left.parquet",
        DATED_SCHEMA,
        [("2024-01-05", 1)],
    )
    lake = MonthlyDataset(spark, str(tmp_path), DATED_SCHEMA, "day")
    lake.append(create_df(spark, DATED_SCHEMA, [("2024-01-05", 1)]))
    assert lake.read().count() == 1


def test_skewed_partition_is_written_by_multiple_tasks(spark, tmp_path):
    df = spark.range(60_000, numPartitions=6).selectExpr(
        "DATE '2024-12-24' AS day", "hash(id) AS id"
    )
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k"}):
        MonthlyDataset(spark, str(tmp_path), DATED_SCHEMA, "day").replace_months(df)
    assert len(list_data_files(tmp_path)) > 2


def test_receivables_with_invalid_date_keys_are_quarantined(spark, tmp_path):
    # Synthetic data with malformed date keys.
    (tmp_path / "titles.csv").write_text(
        "id,due_key,valor_original\n1,20240229,\n2,20240431,1\n3,n/d,1\n4,,1\n"
    )
    receivables_df = ingest_titles(
        spark, *(str(tmp_path / name) for name in ("titles.csv", "lake", "quarantine"))
    )
    assert collect_sorted(
        receivables_df, "RecebimentoID", "raw_key", "DataVencimento", "mes", "outcome"
    ) == [
        (1, "20240229", date(2024, 2, 29), 2, "loaded"),
        (2, "20240431", None, None, "quarantined"),
        (3, "n/d", None, None, "quarantined"),
        (4, None, None, None, "quarantined"),
    ]
