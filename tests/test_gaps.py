"""Check the first missing items per group against a brute-force search."""

import pytest

from haulcast.operators.gaps import find_first_missing_items
from haulcast.session import create_small_dataframe
from tests.support import collect_sorted_rows

ITEMS = [None, *range(-300, 465, 3)]
SUPPLIED_ITEM_CASES = {
    "all": ITEMS * 2,
    "none": [],
    "only unknown": [1, 2],
    "one block": ITEMS[:64],
    "across blocks": ITEMS[:62] + ITEMS[66:],
    "a block skipped": ITEMS[:63] + ITEMS[128:],
    "all but the last": ITEMS[:-1],
    "only the last": ITEMS[-1:],
    "scattered": [item for i, item in enumerate(ITEMS) if i % 50 != 49],
}


@pytest.mark.parametrize(
    ("n_required", "is_hot"), [(0, False), (3, False), (256, False), (200, True)]
)
def test_finds_first_missing_items_per_group(spark, request, n_required, is_hot):
    if is_hot:
        request.getfixturevalue("tiny_tasks")
    groups_df = create_small_dataframe(
        spark, [(name,) for name in SUPPLIED_ITEM_CASES], "name string"
    )
    required_df = create_small_dataframe(
        spark, [(item,) for item in ITEMS[:n_required] * 2], "id bigint"
    )
    rows = [
        (name, item) for name, items in SUPPLIED_ITEM_CASES.items() for item in items
    ]
    expected = [
        (name, rank, item)
        for name, items in sorted(SUPPLIED_ITEM_CASES.items())
        for rank, item in enumerate(
            [item for item in ITEMS[:n_required] if item not in items][:6], 1
        )
    ]
    missing_df = find_first_missing_items(
        groups_df,
        required_df,
        create_small_dataframe(spark, rows, "name string, id bigint"),
        "name",
        "id",
        6,
    )
    assert collect_sorted_rows(missing_df, "name", "place", "id") == expected
