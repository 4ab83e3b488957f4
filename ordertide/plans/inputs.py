"""Access to the input tables in a data directory and the derived tables shared by several jobs."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ordertide.concurrency import run_concurrently
from ordertide.operators.cleaning import Cleaning
from ordertide.operators.features import DemandContext, model_input_from_cleaned
from ordertide.operators.preparation import filter_valid_sales, with_region
from ordertide.operators.sentiment import WordWeightScorer, attach_scores, name_scores
from ordertide.schemas import MODEL_INPUT_SCHEMA
from ordertide.sources.scratch import materialise
from ordertide.sources.tables import JobOutputs, read_table


class JobInputs:
    """Read input tables and recompute derived tables, without writing the reports their own jobs produce.

    If ``stage_dir`` is the output directory of a job that wrote ``model_input``, that table is read instead.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, stage_dir: str | None = None
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.stage_dir = stage_dir

    def table(self, name: str, optional: bool = False) -> DataFrame:
        return read_table(self.spark, self.data_dir, name, optional)

    @cached_property
    def order_lines(self) -> DataFrame:
        return self.table("order_lines")

    @cached_property
    def region_map(self) -> DataFrame:
        return self.table("region_map")

    @cached_property
    def scorer(self) -> WordWeightScorer:
        return WordWeightScorer(self.table("sentiment_terms"))

    def sales(self) -> DataFrame:
        return filter_valid_sales(self.order_lines)

    def regional_sales(self) -> DataFrame:
        return with_region(self.sales(), self.region_map)

    def feed(self) -> DataFrame:
        """Return the order feed with redelivered records deduplicated."""
        return self.table("order_feed").distinct()

    def cleaned(self) -> DataFrame:
        cleaned_df, _ = Cleaning.fit(self.order_lines).coded_survivors(self.region_map)
        return cleaned_df

    def features(self) -> DataFrame:
        return DemandContext.of(self.cleaned()).feature_table()

    def scored_features(self) -> DataFrame:
        cleaned_df = self.cleaned()
        context, scores = run_concurrently(
            self.spark,
            lambda: DemandContext.of(cleaned_df, in_order=True),
            lambda: name_scores(cleaned_df, self.scorer),
        )
        return attach_scores(context.feature_table(), scores, self.scorer)

    def model_input(
        self,
        point_in_time: bool = False,
        carry: Sequence[str] = (),
        with_keys: bool = True,
    ) -> DataFrame:
        """Return the materialised model input. Point-in-time features are null for rows with no prior history.

        No model uses the timestamp, product or retailer columns. If ``with_keys`` is false, they are
        dropped before materialising and are shuffled only where feature computation needs them.
        """
        drop_columns = () if with_keys else ("order_ts", "product_code", "retailer_id")
        if self.stage_dir and not (point_in_time or carry):
            return (
                JobOutputs(self.spark, self.stage_dir)
                .read("model_input", MODEL_INPUT_SCHEMA)
                .drop(*drop_columns)
            )
        model_input_df = model_input_from_cleaned(
            self.cleaned(), self.scorer, point_in_time, carry
        )
        return materialise(model_input_df.drop(*drop_columns))
