"""Physical plans keep their scale properties: no shuffle of the messages for enrichment
of a many-file input, partial aggregation before each exchange, no Python evaluation."""

import os
import re
import shutil

import pytest

from sessionflow.operators.messages import extra_fields, validate_sessions
from sessionflow.plans import archive_reports as ar
from sessionflow.plans import raw_topic as rt


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def many_files(spark, odd_dir, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("many"))
    spark.read.parquet(f"{odd_dir}/session_messages.parquet").repartition(80).write.parquet(
        f"{folder}/session_messages.parquet")
    geo = f"{odd_dir}/geo_points.parquet"
    if os.path.isdir(geo):
        shutil.copytree(geo, f"{folder}/geo_points.parquet")
    else:
        shutil.copy(geo, folder)
    return folder


def test_enrichment_of_many_files_does_not_shuffle_messages(spark, many_files):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(rt.enrich_sessions_batch(spark, many_files))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "RoundRobinPartitioning" not in plan
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    # the one hash exchange de-duplicates the lookup's keys, under the broadcast
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 1
    assert "EvalPython" not in plan


def test_breakdown_combines_before_the_exchange(spark, small_dir):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(ar.breakdown_by_country_device(spark, small_dir))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 1
    assert plan.count("HashAggregate") == 2


def test_messages_are_parsed_where_spark_shares_repeated_parts(spark, small_dir):
    checked = validate_sessions(extra_fields(rt.messages(spark, small_dir)))
    generators = [line for line in _plan(checked.where("valid")).splitlines() if "Generate " in line]
    assert len(generators) == 2 and not any("from_json" in line or "schema_of_variant" in line for line in generators)
