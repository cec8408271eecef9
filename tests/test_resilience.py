"""Tests that results are unaffected by cluster configuration or the loss of cached executor data."""

import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest

from farelake.catalog import get_equivalent_sql, discover_queries
from farelake.lake.queries import export_trips_json
from farelake.session import run_in_parallel, create_isolated_session
from farelake.sources import workspace
from tests.support import (
    assert_same_table,
    collect_sorted_tuples,
    run_sql,
    run_stored_sql,
)

NON_DEFAULT_SPARK_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.ansi.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.caseSensitive": "true",
    "spark.sql.files.maxPartitionBytes": "16k",
    "spark.sql.session.timeZone": "Pacific/Chatham",
    "spark.sql.shuffle.partitions": "3",
}

CONFIG_SENSITIVE_QUERIES = [
    "charge_rule_audit",
    "discarded_rows_audit",
    "ingest_rebuild_resent",
    "nulls_by_payment_type",
    "peak_concurrent_trips",
    "stream_airport_sliding_revenue",
    "suspect_trips",
]


@pytest.mark.parametrize("name", CONFIG_SENSITIVE_QUERIES)
def test_query_results_are_unchanged_with_non_default_config(spark, awkward_dir, name):
    query = discover_queries()[name]
    session = create_isolated_session(spark, NON_DEFAULT_SPARK_CONF)
    assert_same_table(
        query(session, awkward_dir), run_sql(get_equivalent_sql(query), awkward_dir)
    )


def test_exported_records_are_unchanged_with_non_default_config(spark, awkward_dir):
    exported_df = export_trips_json(
        create_isolated_session(spark, NON_DEFAULT_SPARK_CONF), awkward_dir
    )
    assert_same_table(
        exported_df.drop("record"),
        run_stored_sql("farelake.lake", "exported_members", awkward_dir),
    )


def test_working_set_survives_cache_eviction_and_source_deletion(spark, tmp_path):
    spark.range(5).write.parquet(str(tmp_path / "input"))
    with workspace.cache_working_set(
        spark.read.parquet(str(tmp_path / "input")), 2
    ) as df:
        assert df.count() == 5
        shutil.rmtree(tmp_path / "input")
        df.unpersist(blocking=True)
        assert collect_sorted_tuples(df.selectExpr("sum(id)")) == [(10,)]
    assert list(Path(spark.conf.get(workspace.SHARED_FOLDER_SETTING)).glob("*/rdd-*"))


def test_missing_shared_folder_raises_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=workspace.SHARED_FOLDER_SETTING):
        workspace.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_run_in_parallel_preserves_order_and_inherits_local_properties(spark):
    context = spark.sparkContext
    context.setLocalProperty("team", "lake")
    try:
        results = run_in_parallel(
            spark, lambda item: (item, context.getLocalProperty("team")), range(20)
        )
    finally:
        context.setLocalProperty("team", None)
    assert results == [(item, "lake") for item in range(20)]
