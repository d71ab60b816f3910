"""Test that results stay correct when an executor's shuffle output is lost mid-job."""

from concurrent.futures import ThreadPoolExecutor, wait

import pytest

from riskloom.queries import (
    monitoring,
    monitoring_sql,
    preprocessing,
    preprocessing_sql,
    selection,
    selection_sql,
)
from tests.support import assert_matches_sql

# Spark allows four attempts per stage, so three shuffle losses cannot exhaust the retries.
LOSSES, SECONDS_BETWEEN_LOSSES = 3, 1.5


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (preprocessing.feature_baselines, preprocessing_sql.FEATURE_BASELINES),
        (selection.precision_recall_curve, selection_sql.PRECISION_RECALL_CURVE),
        (monitoring.model_monitoring, monitoring_sql.MODEL_MONITORING),
    ],
    ids=["baselines", "curve", "monitoring"],
)
def test_query_recovers_from_losing_all_shuffle_output(
    spark, data_dir, many_slices, query, sql
):
    def remove_shuffle_output():
        spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
        spark_env.mapOutputTracker().removeOutputsOnHost(
            spark_env.blockManager().blockManagerId().host()
        )

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(query, spark, data_dir)
        for _ in range(LOSSES):
            wait([future], SECONDS_BETWEEN_LOSSES)
            remove_shuffle_output()
    result_df = future.result()
    result_df.toArrow()
    remove_shuffle_output()
    assert_matches_sql(result_df, sql, data_dir)
