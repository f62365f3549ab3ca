"""The cube equals direct slices; saved documents and frames round-trip exactly."""

import os

import pytest

from orderlens.plans import dashboard, slices as S
from orderlens.plans import orders as O
from orderlens.plans.commerce import build_commerce_frame, frame_kpis
from orderlens.session import new_output_dir
from orderlens.sources import slice_store
from orderlens.sources.saved import load_saved_commerce
from orderlens.sources.tables import Tables

from helpers import assert_same_rows


@pytest.fixture(scope="module")
def cube(spark, sf0001):
    out = new_output_dir(spark, "test_cube")
    rows = dashboard.dashboard_cube_job(spark, sf0001, out).collect()
    return out, rows


def test_cube_has_72_cells(cube):
    _, rows = cube
    assert len(rows) == 72
    assert len({(r.region_filter, r.year_filter, r.delivery_filter) for r in rows}) == 72


@pytest.mark.parametrize("cell", [("All regions", "All years", "All orders"), ("Southeast", "2017", "Late"), ("North", "2018", "On time"), ("South", "2016", "Late")])
def test_cube_cell_equals_direct_slice(spark, sf0001, cube, cell):
    _, rows = cube
    row = [r for r in rows if (r.region_filter, r.year_filter, r.delivery_filter) == cell][0]
    direct = dashboard.slice_kpis_job(spark, sf0001, *cell).collect()
    if row.is_empty:
        assert direct == []
        return
    cols = [c for c in S.CUBE_MEASURES]
    assert_same_rows(direct, [tuple(row[c] for c in cols)], cols)


def test_saved_slice_lookup_round_trip(spark, cube):
    out, rows = cube
    docs = os.path.join(out, dashboard.DOCUMENTS)
    for r in rows[:10]:
        got = dashboard.saved_slice_lookup(spark, docs, r.region_filter, r.year_filter, r.delivery_filter).collect()
        assert len(got) == 1
        assert got[0].asDict() == {c: r[c] for c in ["is_empty", *S.CUBE_MEASURES]}


def test_missing_slice_and_documents_fail(spark, cube, tmp_path):
    out, _ = cube
    with pytest.raises(slice_store.MissingSliceError, match="Nowhere"):
        dashboard.saved_slice_lookup(spark, os.path.join(out, dashboard.DOCUMENTS), "Nowhere", "All years", "All orders")
    with pytest.raises(slice_store.MissingSliceError):
        dashboard.saved_slice_lookup(spark, str(tmp_path / "absent"), "All regions", "All years", "All orders")


def test_saved_frame_reproduces_frame_kpis(spark, sf0001):
    out = new_output_dir(spark, "test_frame")
    build_commerce_frame(spark, sf0001, out)
    saved = load_saved_commerce(spark, out)
    direct = frame_kpis(O.commerce_frame(Tables(spark, sf0001))).collect()
    again = frame_kpis(saved.frame).collect()
    cols = list(direct[0].asDict())
    assert_same_rows(again, [tuple(direct[0][c] for c in cols)], cols)


def test_text_booleans_are_read_back(spark, tmp_path):
    from orderlens.sources.saved import _as_boolean

    df = spark.createDataFrame([("true",), ("false",), (None,), ("x",)], "is_late string")
    assert [r[0] for r in _as_boolean(df, "is_late").collect()] == [True, False, None, None]
