"""Binning of store and size counts, which prevents models from overfitting to individual values."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from loomcast.settings import UNKNOWN


@dataclass(frozen=True)
class Bins:
    """Equal-width bins beginning at `start`. Lower bounds are inclusive and the last bin is open-ended.

    Nulls are treated as `start`. Values below `start` are clamped to it if `raise_low_values` is set, and otherwise
    get a null bin.
    """

    column: str
    start: int
    width: int
    count: int
    raise_low_values: bool = False

    @property
    def name(self) -> str:
        return f"{self.column}_bin"

    @property
    def labels(self) -> list[str]:
        *lower_bounds, last_bound = range(
            self.start, self.start + self.width * self.count, self.width
        )
        return [
            str(low) if self.width == 1 else f"{low}-{low + self.width}"
            for low in lower_bounds
        ] + [f"{last_bound}+"]

    def number(self) -> Column:
        """Return the zero-based bin index, or null if the value is out of range."""
        fill_fn = F.greatest if self.raise_low_values else F.coalesce
        value = fill_fn(F.col(self.column), F.lit(self.start))
        in_range = (value >= self.start) & (value < float("inf"))
        return F.when(
            in_range,
            F.least(F.floor((value - self.start) / self.width), F.lit(self.count - 1)),
        ).cast("int")

    def label(self) -> Column:
        """Return the bin label, or null if the value is out of range."""
        return F.get(F.lit(self.labels), self.number())

    def category(self) -> Column:
        """Return the bin label as a categorical feature, with `UNKNOWN` in place of null."""
        return F.coalesce(self.label(), F.lit(UNKNOWN))


STORE_BINS = Bins("num_stores", start=0, width=100, count=12)
SIZE_BINS = Bins("num_sizes", start=1, width=1, count=10, raise_low_values=True)
MODEL_BINS = (STORE_BINS, SIZE_BINS)
