import pytest

from cartwise.plans import operations as plan
from tests.compare import assert_same_rows

CASES = [
    ("order_item_counts", plan.order_item_counts, plan.ORDER_ITEM_COUNTS_SQL),
    ("hourly_heatmap", plan.hourly_heatmap, plan.HOURLY_HEATMAP_SQL),
    ("product_positions", plan.product_positions, plan.PRODUCT_POSITIONS_SQL),
    ("picking_staff_per_hour", plan.picking_staff_per_hour, plan.PICKING_STAFF_PER_HOUR_SQL),
    ("early_cart_products", plan.early_cart_products, plan.EARLY_CART_PRODUCTS_SQL),
    ("wide_aisle_orders", plan.wide_aisle_orders, plan.WIDE_AISLE_ORDERS_SQL),
    ("reorder_rate_by_cart_position", plan.reorder_rate_by_cart_position,
     plan.REORDER_RATE_BY_CART_POSITION_SQL),
    ("department_hourly_mix", plan.department_hourly_mix, plan.DEPARTMENT_HOURLY_MIX_SQL),
    ("department_reorder_by_order_number", plan.department_reorder_by_order_number,
     plan.DEPARTMENT_REORDER_BY_ORDER_NUMBER_SQL),
    ("basket_size_distribution", plan.basket_size_distribution, plan.BASKET_SIZE_DISTRIBUTION_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, duck001, name, job, sql):
    n = assert_same_rows(job(spark, sf001), sql, duck001)
    assert n > 0


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, duck_odd, name, job, sql):
    assert_same_rows(job(spark, odd), sql, duck_odd)


def test_heatmap_types_and_order(spark, sf001):
    df = plan.hourly_heatmap(spark, sf001)
    assert [f.dataType.simpleString() for f in df.schema.fields] == [
        "smallint", "smallint", "bigint", "decimal(10,2)", "decimal(10,2)"
    ]
    rows = df.collect()
    keys = [(r.order_dow, r.order_hour_of_day) for r in rows]
    assert keys == sorted(keys)


def test_pick_share_sums_to_one(spark, sf001):
    rows = plan.picking_staff_per_hour(spark, sf001).collect()
    assert abs(sum(r.pick_share for r in rows) - 1.0) < 1e-9


def test_department_shares_sum_to_one(spark, sf001):
    rows = plan.department_hourly_mix(spark, sf001).collect()
    totals: dict[int, float] = {}
    for r in rows:
        totals[r.department_id] = totals.get(r.department_id, 0.0) + r.share_of_department
        assert 0 <= r.order_dow <= 6 and 0 <= r.order_hour_of_day <= 23
    assert totals and all(abs(t - 1.0) < 1e-9 for t in totals.values())


def test_cart_position_lines_add_up_to_all_lines(spark, sf001):
    from cartwise.plans.basket import BasketData

    rows = plan.reorder_rate_by_cart_position(spark, sf001).collect()
    assert sum(r.lines for r in rows) == BasketData.read(spark, sf001).lines.count()
    assert all(0.0 <= r.reorder_rate <= 1.0 for r in rows)


def test_basket_size_cumulative_share_ends_at_one(spark, sf001):
    rows = sorted(plan.basket_size_distribution(spark, sf001).collect(), key=lambda r: r.items_in_order)
    assert rows and abs(rows[-1].cumulative_share - 1.0) < 1e-12
    assert all(a.cumulative_share < b.cumulative_share for a, b in zip(rows, rows[1:]))
