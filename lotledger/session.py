"""Session settings the analyses are written for.

Adaptive execution is what keeps the pick feed's hot lots cheap: it splits a
skewed join partition into several tasks, coalesces small shuffle partitions
and turns a sort-merge join into a broadcast only when the measured size of a
side is below the broadcast threshold. The split is forced even where it
costs an extra shuffle: a row-level join with a lot holding a tenth of the
feed, followed by a grouping, is far cheaper split than run by one task.
Timestamps are read and shown in UTC.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "lotledger", **conf: str) -> SparkSession:
    """A SparkSession with the recommended settings; extra settings override them."""
    builder = SparkSession.builder.master(master).appName(app_name)
    settings = dict(RECOMMENDED_CONF)
    settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
