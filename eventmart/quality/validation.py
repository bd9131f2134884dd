"""Validation of stored layers against expected metrics, and reconciliation between layers."""

import logging
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    expr,
    lit,
    when,
)

from eventmart import schemas
from eventmart.functions.events import STAGE_COUNTS
from eventmart.functions.money import purchase_amt, sum_amount
from eventmart.operators.cleaning import to_detail
from eventmart.operators.differences import differing_rows
from eventmart.operators.joins import join_on, side_by_side
from eventmart.operators.summaries import daily_funnel, user_behavior
from eventmart.plans.warehouse import Warehouse
from eventmart.reports.spending import get_top_spenders
from eventmart.sources.scratch import Scratch

log = logging.getLogger(__name__)

# Map each of the ten check names to the layer or column it reads.
ROW_COUNT_CHECKS = {
    "ods_row_count": "ods",
    "dwd_row_count": "dwd",
    "dws_row_count": "dws",
}
FUNNEL_CHECKS = {
    "funnel_view_users": "view_users",
    "funnel_cart_users": "cart_users",
    "funnel_purchase_users": "purchase_users",
    "funnel_view_to_cart": "view_to_cart_rate",
    "funnel_cart_to_purchase": "cart_to_purchase_rate",
}
TOP_SPENDER_CHECKS = {
    "top_spender_user_id": "user_id",
    "top_spender_amt": "purchase_amt",
}


@dataclass(frozen=True)
class ValidationResult:
    """The `actual` value and `passed` flag of each check, plus the overall status."""

    checks: DataFrame
    passed: int
    total: int

    @property
    def ok(self) -> bool:
        return self.passed == self.total

    def __str__(self) -> str:
        return f"{'OK' if self.ok else 'FAILED'}: {self.passed} of {self.total} checks passed"


def count_layer_rows(warehouse: Warehouse, *layers: str) -> DataFrame:
    """Return the `row_count` of each given `layer`."""
    counts = (
        warehouse.tables[layer].read().agg(lit(layer), count("*")) for layer in layers
    )
    return reduce(DataFrame.union, counts).toDF("layer", "row_count")


def count_layer_rows_by_day(warehouse: Warehouse, *layers: str) -> DataFrame:
    """Count rows by `dt` in a single aggregation, with one `<layer>_rows` column per layer."""
    layer_dfs = (
        warehouse.tables[layer].read().select("dt", lit(layer)) for layer in layers
    )
    counts = (
        count_if(col("layer") == layer).alias(f"{layer}_rows") for layer in layers
    )
    return (
        reduce(DataFrame.union, layer_dfs)
        .toDF("dt", "layer")
        .groupBy("dt")
        .agg(*counts)
    )


def compute_check_metrics(warehouse: Warehouse) -> DataFrame:
    """Compute the `actual` value for each `check_name`. `day` is set only for funnel checks."""

    def unpivot_metrics(
        metrics: DataFrame, checks: dict[str, str], *keys: str
    ) -> DataFrame:
        values = [
            col(column).try_cast(schemas.METRIC_DECIMAL).alias(name)
            for name, column in checks.items()
        ]
        wide = metrics.select(*keys, *values)
        return wide.unpivot(list(keys), list(checks), "check_name", "actual")

    row_counts = count_layer_rows(warehouse, *ROW_COUNT_CHECKS.values()).select(
        concat("layer", lit("_row_count")).alias("check_name"),
        col("row_count").cast(schemas.METRIC_DECIMAL).alias("actual"),
    )
    funnel = warehouse.ads.read().dropna(subset="dt").withColumnRenamed("dt", "day")
    return (
        unpivot_metrics(get_top_spenders(warehouse.dws.read()), TOP_SPENDER_CHECKS)
        .unionByName(row_counts)
        .unionByName(
            unpivot_metrics(funnel, FUNNEL_CHECKS, "day"), allowMissingColumns=True
        )
    )


def validate(warehouse: Warehouse, targets: DataFrame) -> ValidationResult:
    """Run every check in `targets` (`check_name`, `dt`, `expected`) against the stored layers.

    A null `expected` passes if the metric is null or missing. Unknown checks always fail.
    """
    check_name = col("check_name")
    is_known = check_name.isin(*ROW_COUNT_CHECKS, *FUNNEL_CHECKS, *TOP_SPENDER_CHECKS)
    passed = is_known & col("actual").eqNullSafe(col("expected"))
    keyed_targets = targets.withColumn(
        "day", when(check_name.isin(*FUNNEL_CHECKS), col("dt"))
    )
    joined = join_on(
        keyed_targets, compute_check_metrics(warehouse), ["check_name", "day"], "left"
    )
    checks, check_counts = Scratch(warehouse.spark, "checks").store_measured(
        joined.select("check_name", "dt", "expected", "actual", passed.alias("passed")),
        passed=count_if("passed"),
        total=count("*"),
    )
    result = ValidationResult(checks, **check_counts)
    log.log(logging.INFO if result.ok else logging.WARNING, "%s", result)
    return result


def reconcile_layers(warehouse: Warehouse) -> DataFrame:
    """Report for each day whether every layer is consistent with its upstream layer.

    A reload leaves a partition unchanged when it has no rows for it, and late events may have been
    applied to only some layers, so layers can drift apart without any job failing.
    Each layer is recomputed from its stored upstream layer and diffed against its own stored rows.
    `stale_layer` is the most upstream layer that differs, or null if all layers match.
    """
    raw, detail, summary = (
        warehouse.tables[layer].read() for layer in ("ods", "dwd", "dws")
    )
    expected = {
        "dwd": to_detail(raw),
        "dws": user_behavior(detail),
        "ads": daily_funnel(summary),
    }

    def compute_daily_totals(events: DataFrame, layer: str) -> DataFrame:
        aggregates = count("*").alias(f"{layer}_events"), purchase_amt().alias(
            f"{layer}_amt"
        )
        return events.groupBy("dt").agg(*aggregates)

    def count_mismatches(layer: str) -> DataFrame:
        diff_counts = differing_rows(expected[layer], warehouse.tables[layer].read())
        return diff_counts.select(
            "dt", expr("missing_rows + surplus_rows").alias(layer)
        )

    daily_metrics = side_by_side(
        compute_daily_totals(expected["dwd"], "ods"),
        compute_daily_totals(detail, "dwd"),
        summary.groupBy("dt").agg(
            sum(F.sum(name) for name in STAGE_COUNTS).alias("dws_events"),
            sum_amount().alias("dws_amt"),
        ),
        *map(count_mismatches, expected),
    )
    stale_layer = coalesce(*(when(col(layer) > 0, layer) for layer in expected))
    metric_columns = (
        f"{layer}_{name}"
        for name in ("events", "amt")
        for layer in ("ods", "dwd", "dws")
    )
    return daily_metrics.select("dt", *metric_columns, stale_layer.alias("stale_layer"))
