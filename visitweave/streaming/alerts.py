"""Alerts for transferred patients with no matching arrival at another facility."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from visitweave.functions.clinical import holds
from visitweave.functions.times import epoch_seconds, add_seconds
from visitweave.operators.prepare import VISIT_KEY
from visitweave.sources.versioned import VERSION_COLUMN, VersionedTable
from visitweave.storage import checkpoint
from visitweave.streaming.deliveries import MicroBatch
from visitweave.streaming.episodes import TransferMatches

_TRANSFER_COLUMNS = ("source_row", *VISIT_KEY, "from_facility", "due_at")
_ALERT_KEY = ["ppn", "source_row"]


class OverdueTransfers(TransferMatches):
    """Maintains the open alerts: transfers that are still unmatched after their deadline.

    Deadlines use event time, defined as the latest arrival seen so far. An unmatched transfer stays
    in a timers table until event time reaches its `due_at`, whether or not the patient has another
    visit. A late-reported arrival withdraws the alert, however long the delay. Timers in Spark's
    state store can't support this, because their watermark drops late rows.
    """

    @property
    def output(self) -> VersionedTable:
        return self.table("alerts", _ALERT_KEY, cluster_by="ppn")

    def notices(self) -> DataFrame:
        """Return each `raised` or `withdrawn` notice once, with its batch ID in `delivery`."""
        return (
            self.table("notices").read().withColumnRenamed(VERSION_COLUMN, "delivery")
        )

    def apply(self, batch: MicroBatch) -> None:
        batch_id = batch.number
        timers = self.table("timers", _ALERT_KEY)
        notice_log = self.table("notices")
        self.episodes.write(batch_id, batch.unseen(self.episodes))
        new_df = self.episodes.written_by(batch_id)
        due_at = add_seconds(col("arrival_dtg"), self.rules.transfer_seconds)
        rematched_df = checkpoint(
            self.changes(batch, new_df).withColumn("due_at", due_at)
        )
        matched_df = rematched_df.dropna(subset="to_row").select(*_TRANSFER_COLUMNS)
        unmatched_df = rematched_df.where(col("to_row").isNull()).select(
            *_TRANSFER_COLUMNS
        )

        pending_df = timers.read(batch_id)
        if pending_df is not None:
            unmatched_df = unmatched_df.unionByName(
                pending_df.drop(VERSION_COLUMN).join(rematched_df, _ALERT_KEY, "anti")
            )
        is_overdue = holds(
            epoch_seconds(col("due_at")) <= self._clock(batch_id, new_df)
        )
        timers.write(batch_id, unmatched_df.where(~is_overdue), removed=pending_df)

        alerts_df = self.output.read(
            batch_id, batch.among(new_df.select("ppn")), near=new_df
        )
        alerts_df = matched_df.limit(0) if alerts_df is None else alerts_df
        overdue_df = unmatched_df.where(is_overdue)
        raised_df = overdue_df.join(alerts_df, _ALERT_KEY, "anti").withColumn(
            "notice", lit("raised")
        )
        withdrawn_df = matched_df.join(alerts_df, _ALERT_KEY, "semi").withColumn(
            "notice", lit("withdrawn")
        )
        notice_log.write(
            batch_id,
            raised_df.unionByName(withdrawn_df).select(*_TRANSFER_COLUMNS, "notice"),
        )
        notices_df = notice_log.written_by(batch_id)
        new_alerts_df = notices_df.where(col("notice") == "raised").drop("notice")
        self.output.write(batch_id, new_alerts_df, removed=notices_df)

    def _clock(self, batch_id: int, new_df: DataFrame) -> int | None:
        """Record this batch's latest arrival and return the maximum so far, in epoch seconds."""
        event_times = self.table("clocks")
        event_times.write(
            batch_id,
            new_df.agg(F.max(epoch_seconds(col("arrival_dtg"))).alias("second")),
        )
        return event_times.read(batch_id + 1).agg(F.max("second")).first()[0]
