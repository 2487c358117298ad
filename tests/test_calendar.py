"""Tests that extending the calendar scans only dates that could add new days."""

from datetime import date

import pytest

from starmill.sources.operational import Sources
from starmill.warehouse import model
from starmill.warehouse.calendar import extend_calendar
from tests.support import (
    recorded_scans,
    get_scanned_row_counts,
    collect_sorted,
    write_sources,
)


def test_skips_dates_within_covered_range(spark, shop, shop_dimensions):
    with recorded_scans(spark) as scans:
        assert extend_calendar(shop, shop_dimensions).inserted == 0
    assert [
        get_scanned_row_counts(scans, f"/{name}.")
        for name in ("parcela", "conta_receber", "conta_pagar")
    ] == [[], [], []]


@pytest.mark.parametrize(
    ("titles", "added", "gapless"),
    [
        pytest.param([], [], (10, 20), id="empty"),
        pytest.param([(None, None)], [], (10, 20), id="null"),
        pytest.param(
            [(15, None), (15, None), (None, 23)],
            [21, 22, 23],
            (10, 23),
            id="within and after",
        ),
        pytest.param([(8, 20)], [8, 9], (8, 20), id="before and within"),
        pytest.param([(9, None), (21, None)], [9, 21], (9, 21), id="both sides"),
        pytest.param([(None, None), (25, 27)], [25, 26, 27], (25, 27), id="apart"),
    ],
)
def test_adds_days_between_min_and_max_date(
    spark, warehouse, tmp_path, titles, added, gapless
):
    for run, day_pairs in enumerate(([(10, 20)], titles)):
        receivables = [
            (1, 1, 1, 1, *(day and date(2024, 1, day) for day in pair), 1, 1)
            for pair in day_pairs
        ]
        extend_calendar(
            Sources(
                spark,
                write_sources(tmp_path / str(run), {"conta_receber": receivables}),
            ),
            warehouse,
        )
    calendar = warehouse.open(model.DIM_CALENDAR)
    assert collect_sorted(calendar.read().where("Ano > 1900"), "Dia") == sorted(
        zip([*range(10, 21), *added])
    )
    assert calendar.gapless == [20240100 + day for day in gapless]
