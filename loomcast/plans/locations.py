"""Output paths shared between upstream and downstream jobs."""

from __future__ import annotations

from dataclasses import dataclass

from loomcast.sources import files


def _subpath_property(name: str) -> property:
    return property(lambda self: files.join(self.folder, name))


@dataclass(frozen=True)
class OutputPaths:
    """Standard paths within an output folder."""

    folder: str

    processed_history = _subpath_property("processed_history")
    processed_catalogue = _subpath_property("processed_catalogue")
    fitted = _subpath_property("fitted")
    models = _subpath_property("models")
    tuning_trials = _subpath_property("tuning_trials")
    feature_importance = _subpath_property("feature_importance")
    weekly_forecast = _subpath_property("weekly_forecast")
    production_plan = _subpath_property("production_plan")
    revised_plan = _subpath_property("revised_plan")
    validation = _subpath_property("validation")
    model_overview = _subpath_property("model_overview")
    diagnosis = _subpath_property("diagnosis")
    explanation = _subpath_property("explanation")
