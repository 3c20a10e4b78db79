"""Type 2 history from full snapshots, on rows made up for the test."""

from tests.helpers import rows
from tiercast.operators.snapshots import history_from_snapshots


def test_versions_follow_snapshots(spark):
    snapshots = spark.createDataFrame(
        [
            (1, 10, "a", None), (2, 10, "a", None), (3, 10, "A", None),  # null equals null, case counts
            (1, 20, "b", 1.0), (5, 20, "b", 1.0),  # away in between, and back
            (5, 30, None, None),
        ],
        "snapshot_at int, id int, name string, price double",
    )
    # Nothing at all was present at 4.
    instants = spark.createDataFrame([(t,) for t in (1, 2, 3, 4, 5, 5)], "snapshot_at int")
    found = history_from_snapshots(snapshots, instants, ["id"], ["name", "price"])
    assert found.columns == ["id", "name", "price", "__start_at", "__end_at", "__is_current"]
    want = [
        (10, "A", None, 3, 4, False),
        (10, "a", None, 1, 3, False),
        (20, "b", 1, 1, 2, False),
        (20, "b", 1, 5, None, True),
        (30, None, None, 5, None, True),
    ]
    assert rows(found) == sorted(want, key=repr)
    assert history_from_snapshots(snapshots.limit(0), instants, ["id"], ["name", "price"]).count() == 0
