from datetime import date

import pytest

from starmill import cli
from starmill.sources.schemas import SOURCE_SCHEMAS
from starmill.warehouse import model
from starmill.warehouse.loading import IncrementalStrategy
from tests.support import list_data_files, collect_sorted, write_parquet_file

TODAY = date(2031, 5, 6)


def parse(command_line: str):
    return cli.build_parser(TODAY).parse_args(command_line.split())


def test_options_are_parsed_to_parameter_types():
    args = parse(
        "load --table FatoVendas --source s --warehouse w --new-rows missing --strict"
    )
    assert (args.table, args.new_rows, args.strict) == (
        model.FACT_SALES,
        IncrementalStrategy.NOT_STORED,
        True,
    )
    assert parse("labels-by-horizon --source s --horizons 5 10").horizons == [5, 10]
    assert parse("receivables-aging --source s --as-of 2024-02-29").as_of == date(
        2024, 2, 29
    )


def test_dates_default_to_today():
    assert parse("nightly-run --source s").as_of_year == 2031
    assert parse("back-up --warehouse w --backups b").as_of == TODAY


def test_unknown_table_error_lists_valid_choices(capsys):
    with pytest.raises(SystemExit):
        parse("compact --tables Vendas --warehouse w")
    assert "FatoVendas" in capsys.readouterr().err


def test_help_lists_every_job():
    usage = cli.build_parser(TODAY).format_help()
    assert all(name.replace("_", "-") in usage for name in cli.discover_jobs())


def test_sql_can_query_tables_and_slice_views(spark, shop_star, tmp_path):
    query = """
        SELECT ClienteID, count(*) AS lines FROM vw_Recompra90Dias JOIN DimCliente USING (ClienteKey)
        WHERE Recompra90Dias = 1 GROUP BY ClienteID"""
    cli.main(
        [
            "sql",
            "--warehouse",
            shop_star.folder,
            "--statement",
            query,
            "--out",
            str(tmp_path / "out"),
        ]
    )
    assert collect_sorted(spark.read.parquet(str(tmp_path / "out"))) == [(1, 4), (2, 2)]


def run(command: str, **options) -> None:
    cli.main(
        [
            command,
            *(f"--{name.replace('_', '-')}={value}" for name, value in options.items()),
        ]
    )


def test_load_and_maintenance_commands_end_to_end(
    shop_folder, star_copy, tmp_path, capsys
):
    table_options = {"table": "FatoPagamentos", "warehouse": star_copy.folder}
    new_payable = (5, "N", "2024-01-01", "2024-01-31", None, 1, 1, 1, 1, None)
    write_parquet_file(
        tmp_path / "inbox" / "new.parquet", SOURCE_SCHEMAS["conta_pagar"], [new_payable]
    )
    stream_options = {
        "streamed": "conta_pagar",
        "inbox": tmp_path / "inbox",
        "checkpoint": tmp_path / "progress",
    }
    run("stream", source=shop_folder, **stream_options, **table_options)
    for command in ("load", "retry", "merge"):
        run(command, source=shop_folder, **table_options)
    run(
        "compact",
        tables="FatoPagamentos",
        warehouse=star_copy.folder,
        out=tmp_path / "layouts",
    )
    run("unused-folders", **table_options)

    log_df = (
        star_copy.load_log()
        .where("table_name = 'FatoPagamentos' AND run > 1")
        .orderBy("run")
    )
    assert [(report.action, report.inserted) for report in log_df.collect()] == [
        ("append", 1),
        ("append", 0),
        ("append", 0),
        ("merge", 0),
        ("compact", 0),
    ]
    assert capsys.readouterr().out.count("/FatoPagamentos/rows/") == 2


def test_nightly_stages_run_standalone(shop_star, tmp_path):
    run(
        "export-csv",
        warehouse=shop_star.folder,
        csv=tmp_path / "csv",
        as_of_year=2026,
        years=1,
    )
    run("upload-csv", csv=tmp_path / "csv", lake=tmp_path / "lake")
    assert [name.rpartition("/")[0] for name in list_data_files(tmp_path / "lake")] == [
        "atrasos/ano=2026/mes=01"
    ]
