from unittest.mock import Mock

import pytest

from farelake.runs import map_concurrently, labelled_run, run_concurrently, with_retries
from farelake.session import (
    ObjectStore,
    session_settings,
    get_shuffle_defaults,
    get_state_partition_count,
)


def get_job_group(spark):
    return spark.sparkContext.getLocalProperty("spark.jobGroup.id")


def test_job_group_propagates_to_concurrent_actions_and_is_cleared_on_exit(spark):
    with labelled_run(spark, "nightly"):
        assert map_concurrently(spark, "ab", lambda _: get_job_group(spark)) == {
            "a": "nightly",
            "b": "nightly",
        }
    assert get_job_group(spark) is None


def test_error_is_logged_and_reraised_after_other_actions_finish(spark, caplog):
    other_action = Mock(__name__="other")
    with pytest.raises(ZeroDivisionError), labelled_run(spark, "nightly"):
        run_concurrently(spark, lambda: 1 / 0, other_action)
    assert other_action.called and "nightly failed" in caplog.text


def test_with_retries_returns_first_success_or_raises_last_error():
    assert with_retries(Mock(side_effect=[OSError, OSError, "done"]), 2, 0) == "done"
    with pytest.raises(KeyError):
        with_retries(Mock(side_effect=[OSError, OSError, KeyError, "done"]), 2, 0)


def test_session_settings_are_restored_on_exit(spark):
    overrides = {"spark.sql.shuffle.partitions": "3", "spark.sql.cbo.enabled": "true"}
    with session_settings(spark, overrides):
        assert {key: spark.conf.get(key) for key in overrides} == overrides
    assert [spark.conf.get(key, None) for key in overrides] == ["8", None]


@pytest.mark.parametrize(
    "settings, shuffle, state",
    [
        ({}, ["200"], 200),
        ({"spark.dynamicAllocation.maxExecutors": "1000"}, ["64000"], 4_000),
        ({"spark.dynamicAllocation.maxExecutors": str(2**31 - 1)}, ["200"], 200),
        ({"spark.sql.shuffle.partitions": "50"}, [], 200),
    ],
)
def test_partition_counts_scale_with_max_cluster_size(settings, shuffle, state):
    mock_context = Mock(master="yarn", defaultParallelism=2)
    mock_spark = Mock(
        conf=settings | {"spark.executor.cores": "4"}, sparkContext=mock_context
    )
    assert list(get_shuffle_defaults(mock_spark).values()) == shuffle
    assert get_state_partition_count(mock_spark) == state


def test_object_store_reads_environment_and_hides_secret_from_repr(monkeypatch):
    # The endpoint and secret are dummy values.
    monkeypatch.setenv("AWS_ENDPOINT_URL", "https://store.example")
    monkeypatch.setenv("AWS_SECRET_ACCESS_KEY", "made-up")
    store = ObjectStore.from_environment()
    assert store.settings()["spark.hadoop.fs.s3a.secret.key"] == "made-up"
    assert store.settings()["spark.hadoop.fs.s3a.path.style.access"] == "true"
    assert "made-up" not in repr(store)
    assert ObjectStore().settings() == {}
