"""Property-based tests of pipeline invariants, using inputs generated by Hypothesis."""

from hypothesis import given, settings
from hypothesis import strategies as st
from cellwatch.plans import audits, gold
from cellwatch.plans.silver import CDR_FEED
from tests.support import at, make_raw_calls, collect_sorted_rows

few_examples = settings(max_examples=4, deadline=None, derandomize=True, database=None)

call = st.fixed_dictionaries(
    {
        "cdr_id": st.sampled_from(["a", "b", "c", "", None]),
        "start_timestamp": st.sampled_from(
            [at(1), at(2), at(2, microseconds=-1), at(9), None]
        ),
        "cell_tower_id": st.sampled_from(["A", "B", None]),
        "duration_sec": st.none() | st.integers(-1, 86_400),
        "data_volume_mb": st.none()
        | st.integers(0, 10_000).map(lambda units: units / 2000),
    }
)
calls = st.lists(call, min_size=10, max_size=30)


@few_examples
@given(calls)
def test_row_counts_reconcile_across_layers(spark, rows):
    raw_df = make_raw_calls(spark, *rows)
    raw_df = raw_df.union(raw_df.filter("record_seq < 4"))
    clean_df = CDR_FEED.clean(raw_df)

    counts = audits.reconcile_layers(raw_df, CDR_FEED, ["cell_tower_id"]).first()

    assert (
        counts.bronze_rows == len(rows) + 4 == counts.passed_rows + counts.rejected_rows
    )
    assert counts.quarantined_rows == CDR_FEED.rejects(raw_df).count()
    assert (
        counts.silver_rows
        == counts.passed_rows - counts.superseded_rows
        == clean_df.count()
    )
    assert counts.gold_rows == gold.daily_network_health(clean_df).count()


@few_examples
@given(calls, st.integers(2, 9))
def test_daily_metrics_do_not_depend_on_partitioning(spark, rows, num_partitions):
    clean_df = CDR_FEED.clean(make_raw_calls(spark, *rows))
    expected, actual = (
        gold.daily_network_health(clean_df.repartition(n)) for n in (1, num_partitions)
    )
    assert collect_sorted_rows(expected) == collect_sorted_rows(actual)
