"""Running daily counts of download outcomes from the response stream.

A stateful streaming aggregation keyed by (UTC day, outcome) with no
watermark: a response counts in its own day however late it arrives.  The
state holds one row per day and outcome.  Each trigger writes the complete
result table, which makes a replayed batch harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeferry.functions.time import utc_date
from lakeferry.operators.responses import outcome_class


def daily_outcome_counts(responses: DataFrame) -> DataFrame:
    """Streaming aggregate ``day, outcome, responses``."""
    return responses.groupBy(utc_date(F.col("requested_at")).alias("day"), outcome_class().alias("outcome")).agg(
        F.count(F.lit(1)).alias("responses")
    )


def start_outcome_counts(responses: DataFrame, result_path: str, checkpoint: str, available_now: bool = True):
    """Keep ``result_path`` holding the current complete counts."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(result_path)

    writer = (
        daily_outcome_counts(responses)
        .writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="0 seconds")
    return writer.start()
