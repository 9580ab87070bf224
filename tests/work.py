"""Collect a job's I/O metrics from the Spark event log."""

import json
import tempfile
from collections.abc import Callable
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import SparkSession


class IOMetrics(NamedTuple):
    rows_read: int
    rows_shuffled: int
    rows_fetched: int
    bytes_shuffled: int


def measure_job_io(
    spark: SparkSession, tmp_dir: Path, job: Callable[[], object]
) -> IOMetrics:
    """Run a job and sum the input, shuffle write and shuffle read metrics of its tasks."""
    sc = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    log_dir = Path(tempfile.mkdtemp(dir=tmp_dir))
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
    )
    sc.listenerBus().waitUntilEmpty()
    listener.start()
    sc.addSparkListener(listener)
    try:
        job()
        sc.listenerBus().waitUntilEmpty()
    finally:
        sc.removeSparkListener(listener)
        listener.stop()
    events = map(json.loads, (log_dir / "events").read_bytes().splitlines())
    task_metrics = [
        event["Task Metrics"] for event in events if "Task Metrics" in event
    ]
    return IOMetrics(
        rows_read=sum(task["Input Metrics"]["Records Read"] for task in task_metrics),
        rows_shuffled=sum(
            task["Shuffle Write Metrics"]["Shuffle Records Written"]
            for task in task_metrics
        ),
        rows_fetched=sum(
            task["Shuffle Read Metrics"]["Total Records Read"] for task in task_metrics
        ),
        bytes_shuffled=sum(
            task["Shuffle Write Metrics"]["Shuffle Bytes Written"]
            for task in task_metrics
        ),
    )
