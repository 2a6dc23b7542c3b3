"""A SparkSession configured for the order-analytics jobs.

Settings that matter at scale:

* the session time zone is UTC, so zoned run times and epoch conversions do
  not depend on where the driver runs;
* adaptive execution is on, with skew-join splitting and partition
  coalescing, so hot keys (one wholesale customer, one currency) are split at
  run time instead of being planned for up front;
* scans split files at 256 MB and adaptive execution aims at 256 MB shuffle
  partitions, so partition counts follow the data instead of a fixed number;
* streaming state (the de-duplication of lines and the running totals) lives
  in RocksDB on local disk and in checkpoints, not in executor memory;
* checkpoints a job no longer references (identity rounds) are removed by
  Spark as it goes, so iterative jobs do not fill the checkpoint folder;
* the Spark UI is off for batch runs.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


def get_session(
    app_name: str = "ordercraft",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Build or reuse a session with :data:`DEFAULT_CONF` plus ``conf``.

    ``shuffle_partitions`` should be sized so that one shuffle partition holds
    roughly 100-200 MB at the target scale.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for k, v in settings.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()
