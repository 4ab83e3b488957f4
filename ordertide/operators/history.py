"""Historical product, retailer and region features as of each order line."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordertide.concurrency import run_concurrently
from ordertide.functions.dates import to_day
from ordertide.functions.numbers import EPSILON
from ordertide.functions.orders import SLOW_MOVER_DAYS, order_value
from ordertide.operators.running import (
    Measure,
    RunningAggregate,
    max_measure,
    line_count,
    of_subtotals,
    sum_measure,
    aggregate_by_key,
    with_running_measures,
    with_running_aggregates,
)
from ordertide.operators.skew import SkewSample
from ordertide.schemas import EVENT_TIME_ORDER
from ordertide.sources.scratch import materialise

BUYER_KEYS = ("product_code", "retailer_id")
NEVER_SOLD_DAYS = 999

# Sales of a skewed product are split into consecutive periods. Other products have a single period.
_PERIOD, _WHOLE = "_period", -1
_PRODUCT_PERIOD_KEYS = ("product_code", _PERIOD)
# The (sum, count) columns of each running mean.
_REGION_MEAN_COLUMNS = ("region_value", "region_lines")
_RETAILER_MEAN_COLUMNS = ("retailer_quantity", "retailer_order_count")


def product_measures() -> dict[str, Measure]:
    """Return the running product measures, which require the flag from ``History.with_new_buyer_flag``."""
    return {
        "product_total_demand": sum_measure(F.col("order_quantity")),
        "product_unique_buyers": sum_measure(F.col("is_new_buyer").cast("bigint")),
        "product_order_freq": line_count(),
        "product_revenue": sum_measure(order_value()),
        "last_order_date": max_measure(to_day("order_ts")),
    }


def price_measures() -> dict[str, Measure]:
    price = F.col("price_per_unit")
    return {
        "price_sum": sum_measure(price),
        "price_count": line_count(),
        "top_price": max_measure(price),
    }


def retailer_measures() -> dict[str, Measure]:
    return {
        "retailer_order_count": line_count(),
        "retailer_quantity": sum_measure(F.col("order_quantity").cast("double")),
        "retailer_total_spend": sum_measure(order_value()),
    }


def region_measures() -> dict[str, Measure]:
    return {"region_lines": line_count(), "region_value": sum_measure(order_value())}


@dataclass(frozen=True)
class History:
    """Adds history features to one sales table, using one shuffle per partition key.

    By default there are two sources of look-ahead: a product's mean price covers all its sales, and
    a key's first line is imputed with the key's overall mean. ``point_in_time`` uses past data only.

    Streaming callers pass their arrival ``order``, and the totals from before the batch as
    ``initial_state_df``. Lines where ``counted`` is false get features but are excluded from the
    history of later lines.
    """

    sample: SkewSample
    point_in_time: bool = False
    order: Sequence[str] = EVENT_TIME_ORDER
    slow_days: int = SLOW_MOVER_DAYS
    promotion_share: float = 0.8
    counted: Column | None = None

    @classmethod
    def of(
        cls,
        sales: DataFrame,
        point_in_time: bool = False,
        order: Sequence[str] = EVENT_TIME_ORDER,
    ) -> "History":
        keys = [name for name in (*BUYER_KEYS, "buyer_region") if name in sales.columns]
        return cls(SkewSample.of(sales, [*keys, *order]), point_in_time, order)

    def with_everything(self, sales: DataFrame, in_order: bool = False) -> DataFrame:
        """Add the promotion, product, region and retailer features to sales that have a region.

        With ``in_order``, a large table is returned in long sorted runs of consecutive lines.
        """
        if not (in_order and self.sample.is_large):
            return self.with_flags(self.with_totals(sales))
        # Reference row_index, or the optimiser prunes the window that sorts the lines.
        lines = self.with_totals(sales, numbered=F.lit(True)).filter("row_index >= 0")
        return self.with_flags(lines.drop("row_index", "row_total"))

    def with_totals(
        self,
        sales: DataFrame,
        source: DataFrame | None = None,
        numbered: Column | None = None,
    ) -> DataFrame:
        """Add the features that depend on other lines. See ``with_running_measures`` for ``source``.

        First-purchase flags and product history share one shuffle, which runs last because it adds
        the most columns. The product-ordered region average also shares it if the table is large
        enough to justify the extra scans for its initial state. With ``counted``, each uses a
        separate shuffle.

        ``numbered`` selects the lines that will be indexed in order. On a large table their
        ``row_index`` and ``row_total`` are added here, in a shuffle shared with all other keys.
        """
        if self.counted is not None:
            lines = self.with_product_history(self.with_new_buyer_flag(sales))
            return self.with_retailer_history(self.with_region_average(lines))
        source = sales if source is None else source
        if numbered is not None and self.sample.is_large:
            lines = self._with_product_totals(lambda: sales, source)
            return self._with_period_totals(lines, source, numbered)

        def add_non_product_features() -> DataFrame:
            lines = (
                sales
                if self._is_region_shared
                else self.with_region_average(sales, source=source)
            )
            return self.with_retailer_history(lines, source=source)

        return self._with_product_totals(add_non_product_features, source)

    def with_flags(self, lines: DataFrame) -> DataFrame:
        """Add the row-level features derived from the output of ``with_totals``."""
        return lines.withColumns(self._promotion_columns() | self._slow_mover_column())

    def with_new_buyer_flag(
        self, sales: DataFrame, known_buyers_df: DataFrame | None = None
    ) -> DataFrame:
        """Flag a retailer's first purchase of a product, unless the pair is in ``known_buyers_df``.

        A running sum of the flags then counts distinct buyers without collecting them into a set.
        """
        initial_state_df = (
            None
            if known_buyers_df is None
            else known_buyers_df.withColumn("purchases", F.lit(1))
        )
        purchases_df = self._running(
            sales, BUYER_KEYS, {"purchases": line_count()}, {}, initial_state_df
        )
        return purchases_df.withColumn("is_new_buyer", F.expr("purchases = 0")).drop(
            "purchases"
        )

    def with_promotions(self, sales: DataFrame) -> DataFrame:
        """Add the product's ``mean_price`` and the promotion flag and discount depth relative to it."""
        return self._by_product(sales, {}, None)

    def with_product_history(
        self, flagged_sales: DataFrame, initial_state_df: DataFrame | None = None
    ) -> DataFrame:
        """Add the product's running demand, buyer count, line count, revenue and days since last order.

        Requires ``is_new_buyer``. Also adds the ``with_promotions`` columns, which share the shuffle.
        """
        lines = self._by_product(flagged_sales, product_measures(), initial_state_df)
        return _with_days_since_last_order(lines).withColumns(self._slow_mover_column())

    def with_retailer_history(
        self,
        sales: DataFrame,
        initial_state_df: DataFrame | None = None,
        source: DataFrame | None = None,
    ) -> DataFrame:
        """Add the retailer's running line count, mean quantity and total spend."""
        prior_measures = retailer_measures()
        overall_measures, _ = self._mean(prior_measures, *_RETAILER_MEAN_COLUMNS)
        lines = self._running(
            sales,
            ["retailer_id"],
            prior_measures,
            overall_measures,
            initial_state_df,
            source,
        )
        return self._with_retailer_mean(lines)

    def with_region_average(
        self,
        sales: DataFrame,
        initial_state_df: DataFrame | None = None,
        source: DataFrame | None = None,
    ) -> DataFrame:
        """Add the mean order value of the region's preceding lines.

        By default lines are sorted by product first, so a preceding line may be later in time.
        """
        prior_measures = region_measures()
        overall_measures, _ = self._mean(prior_measures, *_REGION_MEAN_COLUMNS)
        order = self.order if self.point_in_time else ("product_code", *self.order)
        lines = replace(self, order=order)._running(
            sales,
            ["buyer_region"],
            prior_measures,
            overall_measures,
            initial_state_df,
            source,
        )
        return self._with_region_mean(lines)

    @property
    def _is_region_shared(self) -> bool:
        return self.sample.is_large and not self.point_in_time

    def _periods(
        self, keys: Sequence[str]
    ) -> tuple[int, Callable[[DataFrame], DataFrame]]:
        """Return the number of periods across skewed keys and a function that adds the period column."""
        if splits := self.sample.pieces(keys, self.order):
            return splits.count, lambda lines: splits.assign(lines, _PERIOD).fillna(
                {_PERIOD: _WHOLE}
            )
        return 0, lambda lines: lines.withColumn(_PERIOD, F.lit(_WHOLE))

    def _with_product_totals(
        self, build_sales: Callable[[], DataFrame], source: DataFrame
    ) -> DataFrame:
        """Add running totals in one shuffle by product.

        ``build_sales`` runs concurrently with the computation of the initial state.
        """
        num_periods, assign_period = self._periods(["product_code"])
        source_with_period = assign_period(source)
        lines, region_aggregates, product_aggregates = run_concurrently(
            source.sparkSession,
            lambda: assign_period(build_sales()),
            lambda: (
                [self._region_tally(source_with_period)]
                if self._is_region_shared
                else []
            ),
            lambda: self._product_tallies(source_with_period),
        )
        lines = self._with_product_tallies(
            lines, [*region_aggregates, *product_aggregates], num_periods
        )
        if region_aggregates:
            lines = self._with_region_mean(lines)
        lines = lines.withColumn("is_new_buyer", F.expr("purchases = 0")).drop(
            _PERIOD, "purchases"
        )
        return _with_days_since_last_order(_with_mean_price(lines))

    def _with_product_tallies(
        self, lines: DataFrame, aggregates: Sequence[RunningAggregate], num_periods: int
    ) -> DataFrame:
        """Apply the aggregates, giving each skewed product period its own partition on a large table.

        Each period already fills a task. Hash partitioning would colocate periods with other
        products and, as their number grows, with each other.
        """
        num_tasks = self.sample.tasks
        if not (num_tasks and num_periods):
            return with_running_aggregates(
                lines, _PRODUCT_PERIOD_KEYS, self.order, aggregates, num_tasks
            )
        partition_id = F.expr(
            f"IF({_PERIOD} = {_WHOLE}, {num_periods} + pmod(hash(product_code), {num_tasks}), {_PERIOD})"
        )
        aggregates = [
            replace(agg, opening=agg.opening.withColumn(_PERIOD, partition_id))
            for agg in aggregates
        ]
        lines = lines.withColumn(_PERIOD, partition_id)
        return with_running_aggregates(
            lines,
            _PRODUCT_PERIOD_KEYS,
            self.order,
            aggregates,
            num_periods + num_tasks,
            in_turn=True,
        )

    def _with_period_totals(
        self, sales: DataFrame, source: DataFrame, numbered: Column
    ) -> DataFrame:
        """Add running totals in one shuffle by table-wide period, seeding each key from earlier periods."""
        _, assign_period = self._periods([])
        source_with_period = assign_period(source)
        empty_sample = SkewSample([], source_with_period.schema)

        def build_aggregate(
            key: str,
            prior_measures: Mapping[str, Measure],
            mean_columns: tuple[str, str],
        ) -> RunningAggregate:
            subtotals_df = aggregate_by_key(
                source_with_period, [key, _PERIOD], prior_measures
            )
            return self._mean_tally(
                subtotals_df, key, [_PERIOD], prior_measures, mean_columns, empty_sample
            )

        aggregates = [
            build_aggregate("retailer_id", retailer_measures(), _RETAILER_MEAN_COLUMNS)
        ]
        if self.point_in_time:
            aggregates.append(
                build_aggregate("buyer_region", region_measures(), _REGION_MEAN_COLUMNS)
            )
        row_index, row_total = (
            {name: sum_measure(numbered.cast("bigint"))}
            for name in ("row_index", "row_total")
        )
        period_sizes_df = aggregate_by_key(
            source_with_period, [_PERIOD], row_index | row_total
        )
        offsets_df = with_running_measures(
            period_sizes_df,
            [],
            [_PERIOD],
            of_subtotals(row_index),
            of_subtotals(row_total),
            sample=empty_sample,
        )
        aggregates.append(RunningAggregate([], offsets_df, row_index, row_total))
        lines = with_running_aggregates(
            assign_period(sales),
            [_PERIOD],
            self.order,
            aggregates,
            self.sample.tasks,
            in_turn=True,
        )
        lines = self._with_retailer_mean(lines.drop(_PERIOD))
        return self._with_region_mean(lines) if self.point_in_time else lines

    def _with_retailer_mean(self, lines: DataFrame) -> DataFrame:
        overall_measures, mean = self._mean(
            retailer_measures(), *_RETAILER_MEAN_COLUMNS
        )
        return lines.withColumn("retailer_avg_quantity", mean).drop(
            "retailer_quantity", *overall_measures
        )

    def _with_region_mean(self, lines: DataFrame) -> DataFrame:
        overall_measures, mean = self._mean(region_measures(), *_REGION_MEAN_COLUMNS)
        return lines.withColumn("region_avg_order_value", mean).drop(
            *_REGION_MEAN_COLUMNS, *overall_measures
        )

    def _region_tally(self, sales: DataFrame) -> RunningAggregate:
        """Build the region aggregate, seeding each (product, period) group from the preceding groups."""
        key = "buyer_region"
        prior_measures = region_measures()
        subtotals_df = materialise(
            aggregate_by_key(sales, [key, *_PRODUCT_PERIOD_KEYS], prior_measures)
        )
        return self._mean_tally(
            subtotals_df,
            key,
            _PRODUCT_PERIOD_KEYS,
            prior_measures,
            _REGION_MEAN_COLUMNS,
        )

    def _mean_tally(
        self,
        subtotals_df: DataFrame,
        key: str,
        group_keys: Sequence[str],
        prior_measures: Mapping[str, Measure],
        mean_columns: tuple[str, str],
        sample: SkewSample | None = None,
    ) -> RunningAggregate:
        """Build the aggregate for a key's running mean from its subtotals in each consecutive group."""
        prior_rollup, (sum_col, count_col) = of_subtotals(prior_measures), mean_columns
        overall_measures, _ = self._mean(prior_measures, sum_col, count_col)
        overall_rollup, _ = self._mean(prior_rollup, sum_col, count_col)
        initial_state_df = with_running_measures(
            subtotals_df,
            [key],
            group_keys,
            prior_rollup,
            overall_rollup,
            sample=sample,
            source=subtotals_df,
        )
        # Only a key's first line falls back to the overall mean.
        fallback_columns = {
            name: F.when(F.col(count_col) == 0, F.col(name))
            for name in overall_measures
        }
        return RunningAggregate(
            [key],
            initial_state_df.withColumns(fallback_columns),
            prior_measures,
            overall_measures,
        )

    def _product_tallies(self, sales: DataFrame) -> list[RunningAggregate]:
        """Build the per-retailer purchase count and product history aggregates, seeded from earlier periods."""
        buyer_measures = {
            "product_unique_buyers": sum_measure(F.expr("bigint(purchases = 0)"))
        }
        prior_measures, overall_measures = self._with_prices(
            product_measures() | buyer_measures
        )
        additive_measures = {
            name: measure
            for name, measure in (prior_measures | overall_measures).items()
            if name not in buyer_measures
        }
        buyer_periods_df = aggregate_by_key(
            sales.filter(F.col(_PERIOD) != _WHOLE),
            [*BUYER_KEYS, _PERIOD],
            additive_measures,
        )
        prior_period_count = (
            F.row_number().over(Window.partitionBy(*BUYER_KEYS).orderBy(_PERIOD)) - 1
        )
        buyer_periods_df = materialise(
            buyer_periods_df.withColumn("purchases", prior_period_count)
        )
        subtotals_df = aggregate_by_key(
            buyer_periods_df,
            _PRODUCT_PERIOD_KEYS,
            of_subtotals(additive_measures) | buyer_measures,
        )
        rollups = map(of_subtotals, (prior_measures, overall_measures))
        empty_sample = SkewSample([], subtotals_df.schema)
        initial_state_df = with_running_measures(
            subtotals_df, ["product_code"], [_PERIOD], *rollups, sample=empty_sample
        )
        return [
            RunningAggregate(
                ["retailer_id"],
                buyer_periods_df.filter("purchases > 0"),
                {"purchases": line_count()},
            ),
            RunningAggregate([], initial_state_df, prior_measures, overall_measures),
        ]

    def _running(
        self,
        sales: DataFrame,
        keys: Sequence[str],
        prior_measures: Mapping[str, Measure],
        overall_measures: Mapping[str, Measure],
        initial_state_df: DataFrame | None,
        source: DataFrame | None = None,
    ) -> DataFrame:
        if self.counted is not None:
            prior_measures = {
                name: replace(m, value=F.when(self.counted, m.value))
                for name, m in prior_measures.items()
            }
        return with_running_measures(
            sales,
            keys,
            self.order,
            prior_measures,
            overall_measures,
            initial_state_df,
            self.sample,
            source,
        )

    def _mean(
        self, prior_measures: Mapping[str, Measure], sum_col: str, count_col: str
    ) -> tuple[dict[str, Measure], Column]:
        """Return the overall measures used to impute a key's first line, and the running mean column."""
        running_mean = F.try_divide(sum_col, count_col)
        if self.point_in_time:
            return {}, running_mean
        overall_measures = {
            "overall_amount": prior_measures[sum_col],
            "overall_lines": prior_measures[count_col],
        }
        return overall_measures, F.coalesce(
            running_mean, F.try_divide(*overall_measures)
        )

    def _by_product(
        self,
        sales: DataFrame,
        measures: dict[str, Measure],
        initial_state_df: DataFrame | None,
    ) -> DataFrame:
        lines = self._running(
            sales, ["product_code"], *self._with_prices(measures), initial_state_df
        )
        return _with_mean_price(lines).withColumns(self._promotion_columns())

    def _with_prices(
        self, measures: dict[str, Measure]
    ) -> tuple[dict[str, Measure], dict[str, Measure]]:
        """Return a product's (prior, overall) measures. Price measures are prior only with ``point_in_time``."""
        prices = price_measures()
        return (measures | prices, {}) if self.point_in_time else (measures, prices)

    def _promotion_columns(self) -> dict[str, Column]:
        price = F.col("price_per_unit")
        mean_price = F.col("mean_price")
        is_promoted = F.when(
            price < self.promotion_share * mean_price - EPSILON, 1
        ).otherwise(0)
        return {
            "is_promoted": is_promoted,
            "price_x_promotion": price * is_promoted,
            "discount_depth": F.when(
                price < mean_price - EPSILON, (mean_price - price) / mean_price
            ).otherwise(0.0),
        }

    def _slow_mover_column(self) -> dict[str, Column]:
        return {
            "is_slow_mover": (F.col("days_since_last_order") >= self.slow_days).cast(
                "int"
            )
        }


def _with_mean_price(lines: DataFrame) -> DataFrame:
    # Cap at the max price: floating-point error in a long sum can push the mean above a constant price.
    mean_price = F.least(F.try_divide("price_sum", "price_count"), "top_price")
    return lines.withColumn("mean_price", mean_price).drop(*price_measures())


def _with_days_since_last_order(lines: DataFrame) -> DataFrame:
    elapsed_days = F.coalesce(
        F.datediff(to_day("order_ts"), "last_order_date"), F.lit(NEVER_SOLD_DAYS)
    )
    # Clamp at 0: in arrival order, a late-arriving line may predate its product's latest known sale.
    return lines.withColumn(
        "days_since_last_order", F.greatest(elapsed_days, F.lit(0))
    ).drop("last_order_date")
