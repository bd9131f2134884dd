"""Match a stream of cart events to a stream of purchases."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    col,
    collect_set,
    desc,
    explode,
    floor,
    lit,
    sequence,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from eventmart import schemas
from eventmart.functions.times import HOUR, epoch_seconds, seconds_between, time_slot
from eventmart.plans.warehouse import Warehouse
from eventmart.sources.scratch import Scratch
from eventmart.streaming.schedule import MicroBatch, Schedule

_CART_KEY_SCHEMA = schemas.columns(user_id=schemas.BIGINT, product_id=schemas.BIGINT)
ACTION_SCHEMA = schemas.columns(
    _CART_KEY_SCHEMA,
    event_ts=schemas.TIMESTAMP,
    buys=schemas.BOOLEAN,
    period=schemas.BIGINT,
)
OUTCOME_SCHEMA = schemas.columns(
    _CART_KEY_SCHEMA,
    cart_ts=schemas.TIMESTAMP,
    purchase_ts=schemas.TIMESTAMP,
    outcome=schemas.TEXT,
    period=schemas.BIGINT,
)


def match_carts(actions: DataFrame, wait_seconds: int) -> DataFrame:
    """Match each distinct cart event to the earliest purchase within `wait_seconds`.

    `actions` has `ACTION_SCHEMA`. Events are bucketed into time slots of `wait_seconds`, and each
    purchase is also replicated to the previous slot. A running minimum over each slot, in
    descending time order, then gives each cart's next purchase.
    """
    slot = time_slot(wait_seconds)
    is_purchase = col("buys")
    descending_window = (
        Window.partitionBy(*_CART_KEY_SCHEMA.names, "slot")
        .orderBy(desc("event_ts"), desc("buys"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    is_converted = seconds_between("event_ts", "next_purchase") <= wait_seconds
    return (
        actions.distinct()
        .withColumn("slot", explode(sequence(slot - is_purchase.cast("int"), slot)))
        .withColumn(
            "next_purchase",
            F.min(when(is_purchase, col("event_ts"))).over(descending_window),
        )
        .filter(~is_purchase)
        .select(
            *_CART_KEY_SCHEMA.names,
            col("event_ts").alias("cart_ts"),
            when(is_converted, col("next_purchase")).alias("purchase_ts"),
            when(is_converted, "bought").otherwise("abandoned").alias("outcome"),
            "period",
        )
    )


class CartOutcomes:
    """Label each cart `bought` if a purchase follows within `wait_seconds`, else `abandoned`.

    A stream-stream outer join would need a watermark to emit unmatched carts, and would drop
    purchases older than the watermark. Instead, both streams are stored partitioned by period, and
    each micro-batch recomputes its user-product keys in the affected periods. A cart is therefore
    `abandoned` until its purchase arrives, however late. Actions are deduplicated, so replaying a
    micro-batch is idempotent.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        wait_seconds: int = HOUR,
        period_seconds: int | None = None,
    ):
        """`period_seconds` defaults to `wait_seconds`; increase it if batches span many periods."""
        self.wait_seconds = wait_seconds
        self.period_seconds = period_seconds or wait_seconds
        if self.period_seconds < wait_seconds:
            raise ValueError("a period must be at least as long as the wait")
        self.actions = warehouse.add_table(
            "dws", "dws_cart_actions", ACTION_SCHEMA, "period"
        )
        self.table = warehouse.add_table(
            "dws", "dws_cart_outcomes", OUTCOME_SCHEMA, "period"
        )

    def start(
        self, carts: DataFrame, purchases: DataFrame, schedule: Schedule
    ) -> StreamingQuery:
        """Start a streaming query that updates `table` from two streams of detail events."""
        required_columns = [*_CART_KEY_SCHEMA.names, "event_ts"]
        actions = (
            carts.select(*required_columns, lit(False).alias("buys"))
            .union(purchases.select(*required_columns, lit(True)))
            .dropna(subset=required_columns)
            .withColumn("period", time_slot(self.period_seconds))
        )
        return schedule.start(actions, self._apply)

    def _apply(self, batch: MicroBatch) -> None:
        period = col("period")
        lookback_seconds = col("buys").cast("int") * self.wait_seconds
        earliest_period = floor(
            (epoch_seconds() - lookback_seconds) / self.period_seconds
        )
        with Scratch(self.table.spark, "carts") as scratch:
            actions, metrics = scratch.store_measured(
                batch.rows.distinct(),
                reached=array_union(collect_set(earliest_period), collect_set(period)),
            )
            affected_periods = metrics["reached"]
            batch_keys = actions.select(*_CART_KEY_SCHEMA.names).distinct()
            self.actions.append(actions, change_id=batch.id)
            candidate_actions = (
                self.actions.read(
                    {
                        *affected_periods,
                        *(period_id + 1 for period_id in affected_periods),
                    }
                )
                .filter(
                    period.isin(affected_periods)
                    | earliest_period.isin(affected_periods)
                )
                .join(batch_keys, _CART_KEY_SCHEMA.names, "semi")
            )
            recomputed = match_carts(candidate_actions, self.wait_seconds).filter(
                period.isin(affected_periods)
            )
            self.table.recover()
            unchanged = self.table.read(affected_periods).join(
                batch_keys, _CART_KEY_SCHEMA.names, "anti"
            )
            self.table.rewrite(unchanged.unionByName(recomputed), affected_periods)
