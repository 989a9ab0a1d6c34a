"""Tests that Spark settings are isolated per stream."""

import time
from unittest import mock
from matchweave.store import Store
from matchweave.streaming.sink import StoreSink
from matchweave.workspace import run_concurrently


def test_concurrent_stream_starts_isolate_settings_and_restore_session_conf(
    spark, tmp_path
):
    def start_stream(value):
        writer = mock.Mock()
        writer.trigger().option().start = lambda: time.sleep(
            0.3
        ) or store.spark.conf.get("stream.own", None)
        return StoreSink(store, settings={"stream.own": value})._start(value, writer)

    store = Store(spark.newSession(), str(tmp_path))
    assert run_concurrently(spark, start_stream, "abc") == list("abc")
    assert store.spark.conf.get("stream.own", None) is None
