from __future__ import annotations

from unittest.mock import Mock

import pytest

from shopgauge.functions.joins import skew_safe_join
from shopgauge.session import run_concurrently, get_checkpoint_dir
from tests.support import assert_same_rows, create_dataframe


def mock_session_without_checkpoint_dir(
    master: str, configured_dir: str | None
) -> Mock:
    session = Mock()
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    session.conf.get.return_value = configured_dir
    return session


def test_cluster_requires_checkpoint_dir():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(mock_session_without_checkpoint_dir("yarn", None))


def test_uses_configured_checkpoint_dir():
    session = mock_session_without_checkpoint_dir("local[2]", "/shared/scratch")
    get_checkpoint_dir(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("/shared/scratch")


def test_run_concurrently_preserves_result_order_and_local_properties(spark):
    context = spark.sparkContext
    context.setLocalProperty("report", "nightly")
    try:
        results = run_concurrently(
            spark, spark.range(3).count, lambda: context.getLocalProperty("report")
        )
    finally:
        context.setLocalProperty("report", None)
    assert results == [3, "nightly"]


def test_skew_safe_join_handles_hash_collisions(spark):
    # Nulls are skipped when hashing, so (1, null) and (null, 1) have the same hash.
    df = create_dataframe(
        spark, "a bigint, b bigint", [(1, None), (None, 1), (None, None)]
    )
    lookup_df = create_dataframe(
        spark, "a bigint, b bigint, label string", [(1, None, "x"), (None, None, "y")]
    )
    expected = [(1, None, "x"), (None, 1, None), (None, None, "y")]
    assert_same_rows(skew_safe_join(df, lookup_df, ["a", "b"]), expected)
    with pytest.raises(TypeError, match="same type"):
        skew_safe_join(df.selectExpr("int(a) AS a"), lookup_df, ["a"])
