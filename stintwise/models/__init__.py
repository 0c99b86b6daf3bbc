"""Statistical and machine learning models: ratings, corrected pace, uncertainty, predictions and explanations."""

from stintwise.models.driver_models import (
    driver_pace_forecast,
    driving_profile_clusters,
)
from stintwise.models.lap_models import (
    lap_accuracy_model,
    next_lap_time_model,
    pit_stop_model,
)
from stintwise.models.networks import teammate_networks
from stintwise.models.race_pace import clean_median_bootstrap, corrected_driver_pace
from stintwise.models.ratings import driver_strength_ratings, driver_team_effects
from stintwise.models.slow_laps import slow_lap_causes

__all__ = [
    "clean_median_bootstrap",
    "corrected_driver_pace",
    "driver_pace_forecast",
    "driver_strength_ratings",
    "driver_team_effects",
    "driving_profile_clusters",
    "lap_accuracy_model",
    "next_lap_time_model",
    "pit_stop_model",
    "slow_lap_causes",
    "teammate_networks",
]
