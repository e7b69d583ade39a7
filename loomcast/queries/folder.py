"""Access to the input tables stored under their standard names in a data folder."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from loomcast.features.styles import Styles
from loomcast.forecast.production import production_plan
from loomcast.forecast.weekly import weekly_forecast
from loomcast.sources import files, schemas, tables


class DataFolder:
    """Paths and lazily loaded DataFrames for the input tables in a folder."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self.history_location = self._location("weekly_history")
        self.catalogue_location = self._location("new_products")
        self.scores_location = self._location("weekly_scores")
        self.feed_location = self._location("weekly_feed")
        self.anchors_location = self._location("style_anchors")

    @cached_property
    def history(self) -> DataFrame:
        return tables.read_history(self.spark, self.history_location)

    @cached_property
    def catalogue(self) -> DataFrame:
        return tables.read_catalogue(self.spark, self.catalogue_location)

    @cached_property
    def scores(self) -> DataFrame:
        return tables.read_scores(self.spark, self.scores_location)

    @cached_property
    def feed(self) -> DataFrame:
        return tables.read_feed(self.spark, self.feed_location)

    @cached_property
    def styles(self) -> Styles:
        return Styles.from_anchors(
            tables.read_anchors(self.spark, self.anchors_location)
        )

    @cached_property
    def plan(self) -> DataFrame:
        """The production plan computed from this folder's scores and catalogue."""
        return production_plan(weekly_forecast(self.scores), self.catalogue)

    def lines(self, table_name: str) -> DataFrame:
        return tables.read_table(
            self.spark,
            self._location(table_name),
            schemas.DELIVERED_LINES,
            "delivered lines",
        )

    def _location(self, table_name: str) -> str:
        return files.join(self.folder, f"{table_name}.parquet")
