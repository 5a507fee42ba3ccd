"""A Spark session configured the way the jobs expect to run."""

from __future__ import annotations

from pyspark.sql import SparkSession

#: Settings the jobs rely on. AQE re-plans joins from measured sizes, coalesces small shuffle
#: partitions and splits skewed ones (one track and one account carry a large share of the
#: sales); times are zoneless, but a fixed session zone keeps any conversion repeatable.
#: Join strategies are picked from measured sizes only: without table statistics the
#: planner's estimate of a join's output is unreliable and can choose to broadcast the fact
#: side, so static broadcasting is off and AQE broadcasts a side once its shuffle shows it is
#: under 64 MB (explicit hints on size-checked lookups still apply).
#: Streaming state (line ids already seen, per-invoice sums) lives in RocksDB on local disk
#: with checkpointed changelogs, so it can outgrow executor memory.
RECOMMENDED_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "storelens",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with :data:`RECOMMENDED_CONF` applied.

    ``master`` is left to ``spark-submit`` unless given; ``shuffle_partitions`` should be sized
    so one partition of the largest shuffle fits an executor core's memory (AQE coalesces
    partitions that turn out small).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
