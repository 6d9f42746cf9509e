"""Cashiers' shifts from a stream of transaction documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from forecourt.operators.timeline import cashier_shifts


def start_cashier_shifts(txns: DataFrame, table_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Keep ``table_dir`` equal to :func:`cashier_shifts` of all documents that have arrived.

    There is no watermark: documents that come weeks late still extend or join shifts.
    The state therefore keeps one row for every shift. A batch that is run again after
    a failure writes the same table again.
    """

    def replace(shifts: DataFrame, batch_id: int) -> None:
        shifts.write.mode("overwrite").parquet(table_dir)

    return (
        cashier_shifts(txns)
        .writeStream.outputMode("complete")
        .foreachBatch(replace)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
