"""Progress per area and the completed panel on small made-up rows with results worked out by hand."""

from __future__ import annotations

import pytest

from lumenfold.operators.panel import CLEAN_COLUMNS, align_panels, area_progress, complete_gaps


def test_progress_of_areas(spark):
    rows = [("r", "a", 2000, 100.0), ("r", "a", 2001, 80.0), ("r", "a", 2001, 100.0), ("r", "a", 2003, 72.9), ("r", "b", 2005, 7.0), (None, "c", 2001, 2.0), (None, "c", 2002, 4.0)]
    found = {r["area"]: r for r in area_progress(spark.createDataFrame(rows, "region string, area string, year int, value double")).collect()}
    assert tuple(found["a"])[:6] == ("r", "a", 3, 2000, 2003, 72.9)
    assert found["a"]["annual_factor"] == pytest.approx(0.9) == found["b"]["region_mean_factor"]
    assert found["b"]["annual_factor"] is None and found["b"]["latest_value"] == 7.0
    assert found["c"]["region_mean_factor"] == pytest.approx(2.0)


def test_unmatched_rows_stay_and_gaps_are_filled(spark):
    rows = [
        ("mortality", 1, "south", "a", 2000, 10.0),
        ("mortality", 2, "south", "a", 2002, None),
        ("mortality", 3, "north", "b", 2000, 40.0),
        ("nutrition", 4, None, "a", 2001, 50.0),
        ("nutrition", 5, None, "a", 2002, 60.0),
        ("nutrition", 6, None, "c", 2000, None),
    ]
    clean = spark.createDataFrame([(*r, None, None, None) for r in rows], ", ".join(f"{c} {t}" for c, t in zip(CLEAN_COLUMNS, "string long string string int double double double double".split())))
    got = {(r[0], r[1]): tuple(r)[2:] for r in complete_gaps(align_panels(clean, "full")).collect()}
    # South and north fill 3 and 1 of the rows that have a region; outcomes 10, 10, 10, 40; exposures 50, 50, 60.
    assert got == {
        (1, None): ("south", "a", 2000, 10.0, 50.0, False, False, True),
        (None, 4): ("south", "a", 2001, 10.0, 50.0, True, True, False),
        (2, 5): ("south", "a", 2002, 10.0, 60.0, False, True, False),
        (3, None): ("north", "b", 2000, 40.0, pytest.approx(160 / 3), False, False, True),
        (None, 6): ("south", "c", 2000, 17.5, pytest.approx(160 / 3), True, True, True),
    }
