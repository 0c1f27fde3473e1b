from contextlib import contextmanager
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from cellwatch.jobs.maintenance import append_unseen, compact, upsert
from cellwatch.operators.file_statistics import count_file_overlaps, compute_file_ranges
from cellwatch.operators.layout import Layout
from cellwatch.operators.merge import bloom_semi_join
from cellwatch.operators.schemas import SchemaConflictError
from cellwatch.queries import layers, layers_sql
from cellwatch.runtime import filesystem, scratch
from cellwatch.sources.lake import BY_DATE
from cellwatch.sources.table import BY_BATCH
from tests.support import (
    data_dir,
    connect_duckdb,
    day,
    get_executed_plan,
    make_df,
    collect_sorted_rows,
)

KEYED_SCHEMA = "id string, version int, event_date date"


@pytest.fixture
def table(lake):
    return lake.table("test.rows", BY_DATE)


@contextmanager
def stopping_at_move(monkeypatch, moves_done):
    original_move = filesystem.move
    move_counter = count()

    def move_or_fail(*args):
        if next(move_counter) == moves_done:
            raise OSError("stopped")
        original_move(*args)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(filesystem, "move", move_or_fail)
        yield


def test_upsert_moves_keys_between_partitions_and_leaves_others_untouched(spark, table):
    upsert(
        table,
        make_df(
            spark, KEYED_SCHEMA, [("a", 1, day(1)), ("b", 1, day(2)), ("c", 1, None)]
        ),
        ["id"],
    )
    untouched_partition = Path(table.data_path, f"event_date={day(2)}")
    original_files = set(untouched_partition.iterdir())

    updates = make_df(
        spark,
        f"{KEYED_SCHEMA}, extra int",
        [("a", 0, day(3), 7), ("c", None, day(3), 8)],
    )
    for _ in range(2):
        upsert(table, updates, ["id"])

    expected = [("a", 0, day(3), 7), ("b", 1, day(2), None), ("c", None, day(3), 8)]
    assert collect_sorted_rows(table.read()) == expected
    assert spark.read.parquet(table.data_path).count() == 3
    assert set(untouched_partition.iterdir()) == original_files


def test_upsert_rewrites_only_files_containing_updated_keys(spark, table):
    def upsert_and_list_files(*rows):
        upsert(
            table,
            make_df(spark, KEYED_SCHEMA, [(*row, day(1)) for row in rows]),
            ["id"],
            ["version"],
        )
        return set(table.read().inputFiles())

    files_v1 = upsert_and_list_files(("a", 1), ("b", 1))
    files_v2 = upsert_and_list_files(("c", 1), ("d", 1), ("a", 0))
    files_v3 = upsert_and_list_files(("c", 2), ("e", 1))

    assert files_v1 < files_v2 and files_v2 & files_v3 == files_v1
    assert collect_sorted_rows(table.read(), "id", "version") == list(
        zip("abcde", [1, 1, 2, 1, 1])
    )
    assert table.note().size == 5


@pytest.mark.parametrize(
    ("part", "tasks", "rows_per_file", "grouped"),
    [
        pytest.param("id DIV 100", 4, 1000, True, id="in order"),
        pytest.param("nullif(id DIV 1000, 0)", 4, 1000, True, id="with nulls"),
        pytest.param("id % 40", 4, 1000, False, id="mixed"),
        pytest.param("id DIV 100", 4, 1_000_000, False, id="tiny files"),
        pytest.param("id DIV 1000", 1, 500, False, id="too much for a task"),
    ],
)
def test_is_grouped_requires_well_sized_files_and_tasks(
    spark, part, tasks, rows_per_file, grouped
):
    df = spark.range(0, 4000, 1, tasks).withColumn("part", F.expr(part))
    layout = Layout("part", rows_per_file=rows_per_file)
    assert layout.is_grouped(df) is grouped
    assert layout.is_grouped(df.limit(0)) is False


def test_bloom_semi_join_filters_target_before_any_shuffle(spark):
    target_df = spark.range(200_000)
    source_df = spark.range(0, 200_000, 25).selectExpr("int(id) AS id")
    candidates = bloom_semi_join(target_df, source_df, ["id"], words=1000)
    assert candidates.filter("id % 25 = 0").count() == 8000
    assert candidates.count() < 8000 + 0.05 * 200_000
    assert (
        "Exchange"
        not in get_executed_plan(candidates).partition("BroadcastExchange")[0]
    )


def test_bloom_filter_is_broadcast_in_few_rows(spark, monkeypatch):
    broadcast_dfs = []
    original_broadcast = F.broadcast
    monkeypatch.setattr(
        F, "broadcast", lambda df: broadcast_dfs.append(df) or original_broadcast(df)
    )
    keys = spark.range(100_000)
    assert bloom_semi_join(keys, keys, ["id"], words=64_000).count() == 100_000
    assert [df.count() for df in broadcast_dfs] == [1000]


def test_upsert_by_version_ignores_outdated_rows(spark, table):
    for rows in (
        [("a", 5, day(1)), ("b", 5, day(1))],
        [("a", 4, day(3)), ("b", 6, day(2))],
    ):
        actions = upsert(table, make_df(spark, KEYED_SCHEMA, rows), ["id"], ["version"])
    assert collect_sorted_rows(table.read()) == [("a", 5, day(1)), ("b", 6, day(2))]
    assert collect_sorted_rows(actions) == [("b", "updated", day(1))]
    assert sorted(table.note().changed_since(1)) == [str(day(1)), str(day(2))]

    assert upsert(table, table.read(), ["id"], ["version"]).isEmpty()
    assert table.note().revision == 2


def test_upsert_treats_unversioned_target_rows_as_oldest(spark, table):
    upsert(
        table, make_df(spark, KEYED_SCHEMA, [("a", 9, day(1))]).drop("version"), ["id"]
    )
    upsert(table, make_df(spark, KEYED_SCHEMA, [("a", 1, day(2))]), ["id"], ["version"])
    assert collect_sorted_rows(table.read()) == [("a", day(2), 1)]


@pytest.mark.parametrize("moves_done", range(4))
def test_upsert_recovers_from_interrupted_swap_without_data_loss(
    spark, table, monkeypatch, moves_done
):
    initial_rows = [("a", 1, day(1)), ("kept", 1, day(1)), ("b", 1, day(2))]
    upsert(table, make_df(spark, KEYED_SCHEMA, initial_rows), ["id"])
    updates = make_df(spark, KEYED_SCHEMA, [("a", 2, day(3)), ("b", 2, day(3))])

    with stopping_at_move(monkeypatch, moves_done):
        upsert(table, updates, ["id"], ["version"])
    with pytest.raises(RuntimeError, match="half replaced"):
        table.read()

    upsert(table, updates, ["id"], ["version"])
    assert collect_sorted_rows(table.read()) == [
        ("a", 2, day(3)),
        ("b", 2, day(3)),
        ("kept", 1, day(1)),
    ]
    assert sorted(table.note().changed_since(1)) == [
        str(day(day_num)) for day_num in (1, 2, 3)
    ]
    assert not Path(table.data_path, f"event_date={day(2)}").exists()
    [backup_dir] = Path(table.path, "replaced").iterdir()
    assert collect_sorted_rows(spark.read.parquet(str(backup_dir))) == sorted(
        initial_rows
    )


@pytest.mark.parametrize("moves_done", range(2))
def test_interrupted_file_swap_is_recoverable_and_blocks_only_affected_partition(
    spark, table, monkeypatch, moves_done
):
    for rows in (
        [("a", 1, day(1)), ("far", 1, day(2))],
        [("b", 1, day(1)), ("c", 1, day(1))],
    ):
        upsert(table, make_df(spark, KEYED_SCHEMA, rows), ["id"])
    updates = make_df(spark, KEYED_SCHEMA, [("b", 2, day(1))])

    with stopping_at_move(monkeypatch, moves_done):
        upsert(table, updates, ["id"], ["version"])
    assert collect_sorted_rows(table.read([str(day(2))]), "id") == [("far",)]
    with pytest.raises(RuntimeError, match="half replaced"):
        table.read([str(day(1))])

    upsert(table, updates, ["id"], ["version"])
    assert collect_sorted_rows(table.read(), "id", "version") == [
        ("a", 1),
        ("b", 2),
        ("c", 1),
        ("far", 1),
    ]


def test_failed_replace_leaves_table_unchanged(spark, table):
    df = make_df(spark, KEYED_SCHEMA, [("a", 1, day(1))])
    table.replace(df)
    with pytest.raises(Exception, match="broken"):
        table.replace(
            table.read().withColumn("id", F.raise_error("broken").cast("string"))
        )
    with pytest.raises(ValueError, match="outside"):
        table.replace(df, [str(day(2))])
    assert collect_sorted_rows(table.read()) == [("a", 1, day(1))]
    assert not list(Path(table.path).glob("staged/*"))


def test_replace_does_not_overwrite_untracked_data_directory(spark, table):
    Path(table.data_path).mkdir(parents=True)
    with pytest.raises(FileExistsError):
        table.replace(make_df(spark, KEYED_SCHEMA, []))


def test_read_applies_partition_pruning(spark, table):
    table.replace(make_df(spark, KEYED_SCHEMA, [("a", 1, day(1)), ("b", 1, day(2))]))
    for pruned_file in Path(table.data_path, f"event_date={day(2)}").glob("part-*"):
        pruned_file.write_bytes(b"made unreadable for the test")
    assert collect_sorted_rows(table.read([str(day(1))]), "id") == [("a",)]


def test_schema_evolution_widens_types_and_rejects_conflicts(spark, lake):
    table = lake.table("test.batches", BY_BATCH)
    table.write_batch(make_df(spark, "n int, `a.b` string", [(1, "x")]), 0)
    table.write_batch(make_df(spark, "N long", [(2**40,)]), 1)
    with pytest.raises(SchemaConflictError, match="column n"):
        table.write_batch(make_df(spark, "n string", [("many",)]), 2)
    assert collect_sorted_rows(table.read()) == [(1, "x", 0), (2**40, None, 1)]


def test_append_unseen_treats_nulls_as_equal_and_writes_only_new_rows(spark, lake):
    table = lake.table("test.rejects")
    schema = "id string, arrived int, run int"
    assert append_unseen(table, make_df(spark, schema, [])) == 0
    assert not table.exists()

    batches = [
        [(None, 1, 1), ("a", None, 1)],
        [(None, 1, 2), ("a", None, 2), (None, 2, 2)],
    ]
    for rows, expected_count in zip(batches, (2, 1)):
        assert (
            append_unseen(table, make_df(spark, schema, rows), ["run"], "arrived")
            == expected_count
        )
    assert collect_sorted_rows(table.read()) == [
        (None, 1, 1),
        (None, 2, 2),
        ("a", None, 1),
    ]


def test_append_ignores_uncommitted_files_from_aborted_write(spark, lake):
    table = lake.table("test.rejects")
    append_unseen(table, spark.range(1))
    spark.range(1, 2).write.parquet(
        f"{table.data_path}/_temporary/0/task_1_0001_m_000000"
    )
    append_unseen(table, spark.range(2))
    assert collect_sorted_rows(table.read()) == [(0,), (1,)]


def test_file_overlap_count_matches_pairwise_comparison(spark):
    bounds = [(low, high) for low in range(5) for high in range(low, 5)] * 2
    expected_overlaps = sum(
        a[0] < b[1] and b[0] < a[1] for i, a in enumerate(bounds) for b in bounds[:i]
    )
    ranges = make_df(
        spark, "part int, lowest_x int, highest_x int", [(1, *pair) for pair in bounds]
    )
    assert collect_sorted_rows(count_file_overlaps(ranges, "part", "x")) == [
        (1, len(bounds), expected_overlaps)
    ]


def test_z_order_enables_data_skipping_on_either_column(spark, lake):
    grid = spark.range(64 * 64).selectExpr(
        "1 AS part", "id DIV 64 AS x", "chr(48 + id % 64) AS y"
    )
    lake.table("test.grid", Layout("part")).replace(grid)
    table = lake.table("test.grid", Layout("part", ("x", "y"), rows_per_file=80))
    compact(table)

    file_stats = compute_file_ranges(table.read(), "part", ["x", "y"]).collect()
    assert (
        sum(file.lowest_x <= 20 <= file.highest_x for file in file_stats)
        < len(file_stats) / 3
    )
    assert (
        sum(file.lowest_y <= "D" <= file.highest_y for file in file_stats)
        < len(file_stats) / 3
    )
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(grid)


def test_z_ordered_kpi_table_preserves_row_count_and_skips_files_on_both_columns(spark):
    file_stats = layers.zorder_kpi_layout(spark, data_dir("sf0.01")).collect()
    expected = connect_duckdb(data_dir("sf0.01")).sql(layers_sql.GOLD_KPI_PERFORMANCE)
    assert sum(file.row_count for file in file_stats) == len(expected)
    cell_files = [
        f for f in file_stats if f.lowest_cell_id <= "CELL_000005" <= f.highest_cell_id
    ]
    technology_files = [
        f for f in file_stats if f.lowest_technology <= "5G" <= f.highest_technology
    ]
    assert max(len(cell_files), len(technology_files)) < 0.75 * len(file_stats)


def test_materialize_writes_to_shared_directory(spark):
    materialized_df = scratch.materialize(spark.range(3))
    assert all(
        scratch.get_shared_dir(spark) in file for file in materialized_df.inputFiles()
    )
    assert "Range" not in get_executed_plan(materialized_df)
    assert scratch.materialize(materialized_df) is materialized_df


def test_scratch_tables_are_deleted_on_context_exit(spark):
    outer_df = scratch.materialize(spark.range(1))
    with scratch.short_lived():
        inner_dfs = scratch.materialize_all(spark.range(1), spark.range(2))
        files = [file for df in inner_dfs for file in df.inputFiles()]
        assert scratch.materialize(outer_df) is outer_df
    assert files and not any(filesystem.exists(spark, file) for file in files)
    assert outer_df.count() == 1


def test_cluster_requires_configured_shared_directory(spark, monkeypatch):
    monkeypatch.setattr(scratch, "SHARED_FOLDER_SETTING", "spark.test.unset")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    assert Path(scratch.get_shared_dir(spark)).is_dir()
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="all executors"):
        scratch.get_shared_dir(spark)


def test_load_or_compute_recomputes_until_first_success(spark, tmp_path, written):
    def make_compute_fn(condition):
        return lambda: scratch.materialize(spark.range(3)).filter(
            F.assert_true(condition).isNull()
        )

    with pytest.raises(SparkRuntimeException):
        scratch.load_or_compute(spark, str(tmp_path), make_compute_fn(F.col("id") < 2))
    for condition in (F.col("id") < 3, F.col("id") < 2):
        assert (
            scratch.load_or_compute(
                spark, str(tmp_path), make_compute_fn(condition)
            ).count()
            == 3
        )

    scratch_paths = [path for _, path in written if not path.startswith(str(tmp_path))]
    assert [filesystem.exists(spark, path) for path in scratch_paths] == [False, False]
