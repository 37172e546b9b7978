"""Incremental refresh of the lane mart, without reprocessing bookings from earlier loads."""

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from freightlens.functions.columns import any_of
from freightlens.functions.times import utc_date, utc_midnight
from freightlens.operators.aggregate import (
    partial_aggregates,
    union_by_name,
    summarise,
    finalise_measures,
)
from freightlens.operators.keyed import deduplicate_by_key, semi_join
from freightlens.plans.layers.clean import read_clean
from freightlens.plans.layers.marts import LANE_CONCENTRATION
from freightlens.session import checkpoint_to_shared_dir, stage
from freightlens.sources.warehouse import Warehouse

_BATCH_COLUMN = "load_quarter"
_LANE_MODE_KEYS = ("origin_hub", "destination_hub", "mode")
_LANE_CUSTOMER_KEYS = (*_LANE_MODE_KEYS, "customer_id")
_ADDITIVE_MEASURES = {
    name: measure
    for name, measure in LANE_CONCENTRATION.measures.items()
    if measure.additive
}


class IncrementalLaneMart:
    """Incrementally maintained lane mart, backed by four tables.

    ``loads`` holds the partial aggregates of each load. Distinct customer counts are not additive, so
    ``customers`` tracks the load in which each customer was first seen on a lane. Derived from these are
    ``totals``, the current mart, and ``history``, a snapshot of the affected mart rows after each load.

    A partial load can be applied. If it is resubmitted with more bookings, its partial aggregates are
    replaced and the history is restated. A resubmitted load whose row count has not grown is skipped.
    """

    def __init__(self, warehouse: Warehouse):
        self.loads = warehouse.table("gold", "lane_loads")
        self.customers = warehouse.table("gold", "lane_customers")
        self.totals = warehouse.table("gold", "lane_totals")
        self.history = warehouse.table("gold", "lane_history")

    def current(self) -> DataFrame:
        """Return the mart as of the latest load."""
        return self.totals.read()

    def apply_load(self, clean_df: DataFrame, load_date: datetime.date) -> None:
        """Merge one load, identified by its start date. ``clean_df`` must hold all its bookings so far."""
        bookings_df = clean_df.withColumn(_BATCH_COLUMN, F.lit(load_date))
        if pending_loads := self._grown_loads(bookings_df):
            self._apply(bookings_df, pending_loads)

    def apply_quarters(self, clean_df: DataFrame) -> None:
        """Apply each calendar quarter of ``ingest_ts`` as a load. Quarters with no new rows are counted but not merged."""
        bookings_df = clean_df.withColumn(
            _BATCH_COLUMN, F.trunc(utc_date(F.col("ingest_ts")), "quarter")
        )
        pending_loads = self._grown_loads(bookings_df)
        ingest_ts = F.col("ingest_ts")
        if pending_loads or not self.history.exists():
            quarter_starts = map(F.lit, pending_loads)
            quarter_filters = (
                (ingest_ts >= utc_midnight(start))
                & (ingest_ts < utc_midnight(F.add_months(start, 3)))
                for start in quarter_starts
            )
            self._apply(bookings_df.filter(any_of(quarter_filters)), pending_loads)

    def _applied(self) -> dict[datetime.date, int]:
        return (
            dict(
                self.history.read().groupBy(_BATCH_COLUMN).sum("new_bookings").collect()
            )
            if self.history.exists()
            else {}
        )

    def _grown_loads(self, bookings_df: DataFrame) -> list[datetime.date]:
        applied_counts = self._applied()
        return sorted(
            load
            for load, row_count in bookings_df.groupBy(_BATCH_COLUMN).count().collect()
            if row_count > applied_counts.get(load, 0)
        )

    def _apply(
        self, bookings_df: DataFrame, pending_loads: list[datetime.date]
    ) -> None:
        """Merge the pending loads. Writes are idempotent and history is written last, so retries are safe."""
        self._remember_customers(bookings_df)
        partials_df = summarise(
            bookings_df,
            [_BATCH_COLUMN, *_LANE_MODE_KEYS],
            new_bookings=F.count("*"),
            **partial_aggregates(_ADDITIVE_MEASURES),
        )
        unchanged_dfs = (
            [self.loads.read().filter(~F.col(_BATCH_COLUMN).isin(pending_loads))]
            if self.loads.exists()
            else []
        )
        self.loads.replace(union_by_name(partials_df, *unchanged_dfs))

        snapshots_df = checkpoint_to_shared_dir(self._states())
        self.totals.replace(
            deduplicate_by_key(
                snapshots_df, _LANE_MODE_KEYS, [F.desc(_BATCH_COLUMN)]
            ).drop(_BATCH_COLUMN, "new_bookings")
        )
        high_watermark = max(self._applied(), default=None)
        new_loads = [
            load
            for load in pending_loads
            if high_watermark is None or load > high_watermark
        ]
        if not new_loads or new_loads != pending_loads:
            self.history.replace(
                snapshots_df.filter(~F.col(_BATCH_COLUMN).isin(new_loads))
            )
        for load in new_loads:
            self.history.append(snapshots_df.filter(F.col(_BATCH_COLUMN) == load))

    def _remember_customers(self, bookings_df: DataFrame) -> None:
        """Append first-seen customers per lane. If a backfill predates a customer's stored load, set ``moved_from`` to that load."""
        first_seen_df = stage(
            summarise(
                bookings_df.filter("customer_id IS NOT NULL"),
                _LANE_CUSTOMER_KEYS,
                **{_BATCH_COLUMN: F.min(_BATCH_COLUMN)},
            )
        )
        existing_df = (
            semi_join(self.customers.read(), first_seen_df, _LANE_CUSTOMER_KEYS)
            if self.customers.exists()
            else first_seen_df.limit(0)
        )
        prior_first_seen_df = summarise(
            existing_df,
            [F.struct(*_LANE_CUSTOMER_KEYS).alias("pair")],
            moved_from=F.min(_BATCH_COLUMN),
        )
        joined_df = first_seen_df.join(
            prior_first_seen_df, F.struct(*_LANE_CUSTOMER_KEYS) == F.col("pair"), "left"
        ).drop("pair")
        self.customers.append(
            joined_df.filter(f"moved_from IS NULL OR moved_from > {_BATCH_COLUMN}")
        )

    def _states(self) -> DataFrame:
        """Return a cumulative snapshot of each mart row for every load that changed it."""
        customer_deltas_df = self.customers.read().selectExpr(
            *_LANE_MODE_KEYS,
            f"stack(2, {_BATCH_COLUMN}, 1, moved_from, -1) AS ({_BATCH_COLUMN}, gain)",
        )
        new_customers_df = summarise(
            customer_deltas_df.dropna(subset=_BATCH_COLUMN),
            [_BATCH_COLUMN, *_LANE_MODE_KEYS],
            distinct_customers=F.sum("gain"),
        )
        cumulative_columns = [
            "distinct_customers",
            *partial_aggregates(_ADDITIVE_MEASURES),
        ]
        sum_exprs = {
            name: F.sum(name) for name in ("new_bookings", *cumulative_columns)
        }
        cumulative_window = Window.partitionBy(*_LANE_MODE_KEYS).orderBy(_BATCH_COLUMN)
        return (
            summarise(
                union_by_name(self.loads.read(), new_customers_df).fillna(
                    0, ["distinct_customers"]
                ),
                [_BATCH_COLUMN, *_LANE_MODE_KEYS],
                **sum_exprs,
            )
            .withColumns(
                {
                    name: F.sum(name).over(cumulative_window)
                    for name in cumulative_columns
                }
            )
            .withColumns(finalise_measures(_ADDITIVE_MEASURES))
            .select(
                _BATCH_COLUMN,
                *_LANE_MODE_KEYS,
                "new_bookings",
                *LANE_CONCENTRATION.measures,
            )
        )


def run_incremental_lane_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the booking history into the lane mart in quarterly loads, and return the change history."""
    mart = IncrementalLaneMart(Warehouse(spark, output_dir))
    mart.apply_quarters(read_clean(spark, data_dir))
    return mart.history.read()
