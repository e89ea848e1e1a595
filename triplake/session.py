"""Session settings for running the lake at scale.

The jobs rely on adaptive query execution: it measures shuffle outputs,
coalesces small partitions, splits skewed join partitions and turns joins
with a small measured side into broadcasts. Trip times are wall-clock
readings, so the session zone does not change results; UTC keeps load
times readable.
"""

from __future__ import annotations

import math

TARGET_PARTITION_BYTES = 256 * 1024 * 1024


def recommended_settings(input_bytes: int, total_cores: int) -> dict[str, str]:
    """Settings sized for ``input_bytes`` of landing Parquet on ``total_cores`` executor cores.

    Shuffle partitions start at about one per 256 MB of input (at least two
    waves of the cores); adaptive execution then coalesces them by measured
    size, so small months do not produce small files.
    """
    partitions = max(2 * total_cores, math.ceil(input_bytes / TARGET_PARTITION_BYTES))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(TARGET_PARTITION_BYTES),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(TARGET_PARTITION_BYTES),
        "spark.sql.session.timeZone": "UTC",
    }


def apply_settings(spark, settings: dict[str, str]) -> None:
    for k, v in settings.items():
        spark.conf.set(k, v)
