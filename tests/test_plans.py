"""Test the physical plan properties that let queries scale to very large, skewed datasets."""

import re
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from ginigrid import limits, workspace
from ginigrid.errors import SetupError, TooManyRowsError
from ginigrid.jobs.ingest import store_households
from ginigrid.operators import gini
from ginigrid.operators.joins import lookup_join
from ginigrid.operators.ranks import with_percent_rank
from ginigrid.operators.sequences import sort_with_positions, with_lag_and_lead
from ginigrid.operators.tally import with_running_totals, tally
from ginigrid.plans import audits, counties, instruments, microdata, tracts
from ginigrid.sources.survey import read_households
from tests.building import append_raw_rows, make_person_row


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture(scope="module")
def cluster(spark):
    """Create a session with 32 partitions, AQE disabled, and low window and broadcast row limits."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.files.minPartitionNum", "32")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set(limits.MAX_ROWS_PER_WINDOW, "1000")
    session.conf.set(limits.MAX_BROADCAST_ROWS, "1000")
    return session


@pytest.fixture(scope="module")
def one_hot_group(cluster):
    """Return a single skewed group in which a third of the values are equal and another sixth are null."""
    value_sql = "CASE WHEN id % 3 = 0 THEN 50000 WHEN id % 6 > 1 THEN bigint(exp(8 + id / 10000)) END AS x"
    return cluster.range(60_000, numPartitions=16).selectExpr(
        "id", "int(id < 0) AS g", value_sql
    )


def max_partition_share(df):
    partition_ids = df.withColumn("task", F.spark_partition_id()).toArrow()["task"]
    return max(
        entry["counts"] for entry in partition_ids.value_counts().to_pylist()
    ) / len(partition_ids)


def test_skewed_group_is_distributed_across_partitions(one_hot_group):
    assert (
        max_partition_share(
            with_running_totals(tally(one_hot_group, ["g"], "x"), ["g"], ["n"])
        )
        < 0.12
    )
    narrow_range_counts = tally(
        one_hot_group.selectExpr("g", "id + 1e12 AS x"), ["g"], "x"
    )
    assert (
        max_partition_share(with_running_totals(narrow_range_counts, ["g"], ["n"]))
        < 0.12
    )
    assert max_partition_share(with_percent_rank(one_hot_group, ["g"], "x")) < 0.05
    assert (
        max_partition_share(
            with_lag_and_lead(one_hot_group, ["g"], "id", "id", slice_size=245)
        )
        < 0.2
    )


def test_gini_splits_narrow_value_range_into_balanced_slices(cluster, monkeypatch):
    captured_runs = []
    original_merge_runs = gini.merge_runs
    monkeypatch.setattr(
        gini,
        "merge_runs",
        lambda runs, *args: captured_runs.append(runs)
        or original_merge_runs(runs, *args),
    )
    narrow_range_counts = tally(
        cluster.range(10_000).selectExpr("0 AS g", "1000 + id / 1e4 AS x", "1 AS w"),
        ["g"],
        "x",
        "w",
    )
    assert gini.weighted_gini(narrow_range_counts, ["g"]).first().gini == pytest.approx(
        (1 - 1e-8) / 6 / 1000.49995
    )
    assert (
        captured_runs[0].groupBy("slice").count().agg(F.max("count")).first()[0] <= 100
    )


def test_sort_with_positions_uses_single_distributed_sort(one_hot_group, plan_of):
    sorted_df = sort_with_positions(one_hot_group, ["g"], F.asc_nulls_last("x"), "id")
    assert (
        not re.search(r"\) (Sort|Window|Exchange)", plan_of(sorted_df))
        and max_partition_share(sorted_df) < 0.08
    )
    assert sorted_df.toArrow()["position"].to_pylist() == list(range(1, 60_001))


def test_quality_report_aggregates_each_vintage_once(spark, awkward_data, plan_of):
    scans = re.findall(
        r"ReadSchema: (.*)", plan_of(audits.survey_quality_report(spark, awkward_data))
    )
    assert len(scans) == 4 and scans.count("struct<year:int>") == 2


def test_lookup_join_broadcasts_only_within_size_limit(cluster, plan_of):
    df = cluster.range(10**6)
    assert "BroadcastHashJoin" in plan_of(lookup_join(df, cluster.range(1000), ["id"]))
    assert "Broadcast" not in plan_of(lookup_join(df, cluster.range(1001), ["id"]))
    assert "Broadcast" not in plan_of(
        lookup_join(df, cluster.range(1000), ["id"], width=2)
    )


def test_household_deduplication_uses_partial_aggregation_and_column_pruning(
    spark, awkward_data, plan_of, monkeypatch
):
    monkeypatch.setattr("ginigrid.operators.tally.materialize", lambda df: df)
    plan = plan_of(microdata.microdata_gini_rollup(spark, awkward_data))
    assert (
        "partial_min_by" in plan
        and "SortAggregate" not in plan
        and "SinglePartition" not in plan
    )
    scanned_columns = {
        name
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
        for name in re.findall(r"(\w+):", schema)
    }
    assert scanned_columns == {
        "row_no",
        "sample_id",
        "serial",
        "year",
        "statefip",
        "countyfip",
        "hhincome",
        "hhwt",
    }


def test_single_year_query_pushes_down_sample_id_filter(spark, awkward_data, plan_of):
    assert "LessThanOrEqual(sample_id,200601)" in plan_of(
        instruments.edge_percentiles(spark, awkward_data)
    )


def test_stored_households_avoid_shuffle_until_survey_changes(spark, tmp_path, plan_of):
    data_dir = str(tmp_path)
    append_raw_rows(
        data_dir,
        "survey_persons",
        [
            make_person_row(1, 10, 2006),
            make_person_row(1, 11, 2006),
            make_person_row(1, None, 2007),
        ],
    )
    append_raw_rows(
        data_dir,
        "survey_persons_2018",
        [make_person_row(1, -1, 2018), make_person_row(2, 5, 2018, countyfip=None)],
    )
    computed = read_households(spark, data_dir)
    store_households(spark, data_dir)
    stored = read_households(spark, data_dir)
    assert stored.dtypes == computed.dtypes and sorted(stored.collect()) == sorted(
        computed.collect()
    )
    plan = plan_of(read_households(spark, data_dir, F.col("year") == 2006))
    assert "Exchange" not in plan and re.search(r"PartitionFilters: .* = 2006", plan)

    append_raw_rows(data_dir, "survey_persons", [make_person_row(1, 9, 2006, row_no=0)])
    assert [
        row.hhincome
        for row in read_households(spark, data_dir, F.col("year") == 2006).collect()
    ] == [9]


def test_wide_profile_scan_prunes_unused_columns(spark, awkward_data, plan_of):
    (schema,) = re.findall(
        r"ReadSchema: .*", plan_of(counties.severe_owner_burden(spark, awkward_data))
    )
    assert re.findall(r"c\d{3}", schema) == [
        "c001",
        "c179",
        "c183",
        "c184",
        "c188",
        "c189",
    ]


@pytest.mark.parametrize(
    "query", [tracts.tract_gini, tracts.tract_bin_scores, tracts.tract_instrument_gini]
)
def test_tract_queries_shuffle_once_and_use_codegen_expressions(
    spark, awkward_data, plan_of, query
):
    plan = plan_of(query(spark, awkward_data))
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == 1
    assert not re.search("lambdafunction|Python|Cartesian|NestedLoop", plan)


def test_intermediate_results_use_shared_storage(spark):
    assert workspace.new_scratch_path(spark, "a") != workspace.new_scratch_path(
        spark, "a"
    )
    assert spark.conf.get(
        workspace.CHECKPOINT_DIR_KEY, ""
    ) in workspace.new_scratch_path(spark, "a")
    assert (
        b"ReliableCheckpointRDD"
        in workspace.materialize(spark.range(3)).rdd.toDebugString()
    )


def test_cluster_requires_shared_checkpoint_dir():
    session = Mock(
        conf={}, sparkContext=Mock(master="yarn", getCheckpointDir=lambda: None)
    )
    with pytest.raises(SetupError, match=workspace.CHECKPOINT_DIR_KEY):
        workspace.get_shared_dir(session)
    session.conf[workspace.CHECKPOINT_DIR_KEY] = "hdfs:///shared"
    workspace.get_shared_dir(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(workspace.collect_bounded(spark.range(3), "things", 3)) == 3
    with pytest.raises(TooManyRowsError, match="at most 3 things"):
        workspace.collect_bounded(spark.range(4), "things", 3)
