"""Tests for the order book aggregation used as model input."""

from datetime import date, datetime

from haulcast.models import series
from haulcast.operators.origins import Origins
from tests.support import get_executed_plan, frame, collect_sorted_rows


def test_order_lines_are_exploded_by_origin_after_last_shuffle(spark):
    base_row = {
        "item_no": 1,
        "rm_id": 7,
        "delivery_date": date(2015, 1, 10),
        "modified_at": datetime(2014, 10, 1),
    }
    orders = [(1, 5.0, "open"), (2, 6.0, "closed"), (3, 7.0, "cancelled")]
    rows = [
        base_row | {"purchase_order_id": order_id, "quantity": kg, "status": status}
        for order_id, kg, status in orders
    ]
    origins = Origins.ending_at(date(2015, 1, 1), 3, 2)
    order_book = series._aggregate_order_book(
        frame(spark, "purchase_orders", rows), origins, range(17), None
    )
    plan = get_executed_plan(order_book)
    assert plan.index("Generate explode") < plan.index("Exchange")
    assert collect_sorted_rows(
        order_book.selectExpr("origin", "due[12]", "open[12]", "due[14]", "open[14]")
    ) == [
        (date(2014, 11, 1), 0, 0, 11, 5),
        (date(2015, 1, 1), 11, 5, 0, 0),
    ]
