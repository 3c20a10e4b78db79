"""Batching does not change type 1 or spliced type 2 results, and the
per-batch drop policy equals its whole-feed form (generated feeds)."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tiercast.operators import cdc
from tests.helpers import rows
from tests.test_cdc import SCHEMA, SPEC

change = st.tuples(
    st.integers(0, 3),  # arrival batch
    st.integers(1, 3),  # key
    st.integers(0, 20),  # sequence
    st.sampled_from(["insert", "update", "delete"]),
)
feeds = st.lists(change, min_size=1, max_size=14)
COLS = ["product_id", "price", "__start_at", "__end_at", "__is_current"]


def _df(spark, feed):
    data = [(b, i, k, t, op, None if op == "delete" else float(i)) for i, (b, k, t, op) in enumerate(feed, 1)]
    return spark.createDataFrame(data, SCHEMA)


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(feed=feeds)
def test_batching_invariance(spark, feed):
    spark.catalog.clearCache()  # frames cached by earlier examples
    df = _df(spark, feed)
    batches = [df.where(F.col("batch") == b) for b in sorted({f[0] for f in feed})]

    state = None
    history = logged = None
    t2_state = None
    closed = []
    for batch in batches:
        state = cdc.merge_current_state(state, cdc.applicable_changes(batch, SPEC), SPEC).cache()
        history, to_log = cdc.scd2_splice_batch(history, logged, batch, SPEC)
        history = history.cache()
        logged = (to_log if logged is None else logged.unionByName(to_log)).cache()
        step = cdc.scd2_apply_batch(t2_state, batch, SPEC)
        closed.append(step.closed.cache())
        t2_state = step.state.cache()

    assert rows(cdc.current_view(state, SPEC)) == rows(cdc.scd1(df, SPEC))
    assert rows(history, COLS) == rows(cdc.scd2_spliced(df, SPEC), COLS)
    dropped = cdc.open_versions(t2_state)
    for c in closed:
        dropped = dropped.unionByName(c)
    assert rows(dropped, COLS) == rows(cdc.scd2_in_arrival_order(df, SPEC), COLS)
