"""The order frame and every dashboard table against SQL over the raw tables."""

from collections import Counter
from decimal import Decimal
from itertools import product

import pytest

from orderlens.plans import slices as S
from orderlens.plans.commerce import build_commerce_frame
from orderlens.plans.dashboard import slice_tables
from orderlens.plans.slice_reference import TABLES, slice_sql
from orderlens.sources.saved import FRAME_SCHEMA, ITEMS_SCHEMA, load_saved_commerce
from orderlens.sources.tables import SCHEMAS

from helpers import assert_same_rows, duckdb_rows

SELECTIONS = [
    ("odd", "All regions", "All years", "All orders"),
    ("sf0.01", "Southeast", "2018", "Late"),
]


@pytest.fixture(scope="module")
def saved(spark, data_root):
    return {scale: load_saved_commerce(spark, build_commerce_frame(spark, f"{data_root}/{scale}")[0]) for scale in ("odd", "sf0.01")}


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_order_frame(data_root, saved, scale):
    columns, expected = duckdb_rows(f"{data_root}/{scale}", slice_sql("commerce_frame"))
    assert_same_rows(saved[scale].frame.collect(), expected, columns)


@pytest.mark.parametrize("scale,region,year,delivery", SELECTIONS)
@pytest.mark.parametrize("table", [t for t in TABLES if t != "commerce_frame"])
def test_slice_table(data_root, saved, table, scale, region, year, delivery):
    data = saved[scale]
    got = slice_tables(S.tagged(data.frame, region, year, delivery), data.items, data.payments)[table].drop(*S.K)
    columns, expected = duckdb_rows(f"{data_root}/{scale}", slice_sql(table, region, year, delivery))
    assert got.columns == columns
    assert_same_rows(got.collect(), expected, columns)


#: Made-up orders: a buyer in two regions and years, orders without a buyer, state, delivery, score or year.
FRAME = [
    ("o1", "2017-03", 2017, "Southeast", "SP", "anna", Decimal("10.00"), False, 4, 5.0, "toys"),
    ("o2", "2017-04", 2017, "Southeast", "RJ", "anna", Decimal("20.50"), True, 9, 1.5, "toys"),
    ("o3", "2018-01", 2018, "South", "PR", "anna", Decimal("5.00"), False, None, None, None),
    ("o4", "2018-01", 2018, "South", "PR", "ben", Decimal("0.00"), None, None, 2.0, "books"),
    ("o5", "2019-01", 2019, "Other", None, "ben", Decimal("7.00"), True, 30, 1.0, "books"),
    ("o6", "2017-04", 2017, "Southeast", "SP", None, Decimal("8.00"), False, 3, 4.0, "toys"),
    ("o7", None, None, "North", "PA", "cleo", Decimal("9.00"), None, None, None, "toys"),
]


def _mean(values):
    return sum(values) / len(values) if values else None


def test_cube_counts_orders_and_customers_of_every_cell(spark):
    frame = spark.createDataFrame(FRAME, FRAME_SCHEMA.format(is_late="boolean"))
    expected = []
    for region, year, delivery in product(S.REGION_FILTERS, S.YEAR_FILTERS, S.DELIVERY_FILTERS):
        scoped = [o for o in FRAME if region in (S.ALL_REGIONS, o[3]) and year in (S.ALL_YEARS, str(o[2]))]
        view = [o for o in scoped if delivery == S.ALL_ORDERS or o[7] is (delivery == S.LATE)]
        bought = Counter(o[5] for o in view if o[5])
        figures = [sum(o[6] for o in view), len(view), len(bought), float(sum(o[6] for o in view)) / len(view)] if view else [None] * 4
        figures += [_mean([o[9] for o in view if o[9] is not None]), _mean([o[8] for o in view if o[8] is not None])]
        figures += [_mean([n > 1 for n in bought.values()]), _mean([o[7] for o in scoped if o[7] is not None]) if view else None]
        expected.append((region, year, delivery, not view, *figures))
    assert_same_rows(S.cube_headlines(spark, S.tagged(frame)).collect(), expected, [*S.K, "is_empty", *S.CUBE_MEASURES])


def test_customers_are_not_shuffled_once_per_cell(spark):
    frame = spark.createDataFrame(FRAME, FRAME_SCHEMA.format(is_late="boolean"))
    plan = S.slice_kpis(S.tagged(frame))._jdf.queryExecution().executedPlan().toString()
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line and "customer_unique_id" in line]
    assert shuffles and not any("year_filter" in line or "delivery_filter" in line for line in shuffles)


def test_orders_meet_lines_and_payments_once(spark):
    """The cube joins each order once, not once for every slice it counts in."""
    frame = spark.createDataFrame(FRAME, FRAME_SCHEMA.format(is_late="boolean"))
    items = spark.createDataFrame([("o1", 1, "p", "s", Decimal("10.00"), None, "toys"), ("o4", 1, "p", "s", Decimal("3.00"), None, "books")], ITEMS_SCHEMA)
    paid = [("o1", 1, "card", 1, Decimal("6.00")), ("o1", 2, "card", 1, Decimal("4.00")), ("o4", 1, None, 1, Decimal("3.00")), ("o4", 2, "voucher", 1, Decimal("1.00"))]
    payments = spark.createDataFrame(paid, SCHEMAS["order_payments"])
    t = S.tagged(frame)
    tables = [S.slice_top_categories(t, items), S.slice_payment_mix(t, payments), S.slice_payment_late_rate(t, payments)]
    for table in tables:
        plan = table._jdf.queryExecution().optimizedPlan().toString()
        join = plan[plan.index("Join Inner, (order_id") :]
        assert "Generate" not in join
    categories, mix, late = [[tuple(r) for r in table.where("region_filter = 'All regions' AND year_filter = 'All years' AND delivery_filter = 'All orders'").collect()] for table in tables]
    assert [r[3:] for r in categories] == [(1, "toys", Decimal("10.00")), (2, "books", Decimal("3.00"))]
    assert sorted(r[3:] for r in mix) == [("card", 2), ("voucher", 1)]
    assert [r[3:] for r in late] == [("card", 2, 0.0)]
