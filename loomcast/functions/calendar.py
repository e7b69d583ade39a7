"""Column expressions for seasons, ISO weeks and product life cycles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from loomcast.functions.numbers import ColumnOrName, as_column
from loomcast.settings import MAX_WEEKS

# ISO weeks in which sales peak.
SUMMER_PEAK_WEEK = 23
BLACK_FRIDAY_WEEKS = (47, 48)


def season_type() -> Column:
    """Return 0 for autumn seasons (even `id_season`) and 1 for spring seasons."""
    return F.pmod("id_season", F.lit(2))


def is_fall() -> Column:
    return 1 - season_type()


def is_iso_week(week: ColumnOrName) -> Column:
    return as_column(week).between(1, 53)


def peak_flags(week: ColumnOrName = "num_week_iso") -> dict[str, Column]:
    """Return 0/1 indicator columns for the two sales peaks. Both are 0 for a null week."""
    week = as_column(week)
    return {
        "is_week_23": F.when(week == SUMMER_PEAK_WEEK, 1).otherwise(0),
        "is_black_friday": F.when(week.isin(*BLACK_FRIDAY_WEEKS), 1).otherwise(0),
    }


def week_order() -> Column:
    """Encode (season, ISO year, ISO week) as a numeric sort key. Unlike a struct, it lets `min` use hash aggregation."""
    season = F.col("id_season").cast("bigint")
    year = F.col("iso_year").cast("bigint")
    return season * 1_000_000_000 + year * 1_000 + F.col("num_week_iso")


def planned_weeks(max_weeks: int = MAX_WEEKS) -> Column:
    """Return the forecast horizon: `life_cycle_length` clamped to 1..`max_weeks`, or `max_weeks` if it is null."""
    return F.greatest(F.least("life_cycle_length", F.lit(max_weeks)), F.lit(1))


def parse_launch_date(text: ColumnOrName = "phase_in") -> Column:
    """Parse a leading yyyy-MM-dd date from the string. Return null if it is missing or invalid."""
    return F.regexp_extract(text, r"^\d{4}-\d{2}-\d{2}", 0).try_cast("date")


def iso_week_of_life(launch_date: Column, week_number: ColumnOrName) -> Column:
    """Convert a product's 1-based week on sale to an ISO week. Return 0 if the launch date is null."""
    return F.coalesce(
        F.weekofyear(F.date_add(launch_date, (as_column(week_number) - 1) * 7)),
        F.lit(0),
    )
