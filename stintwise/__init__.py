"""Lap-timing analytics for motor racing, as Spark jobs."""

from stintwise.options import CleanAirOptions, SeasonOptions

__all__ = ["CleanAirOptions", "SeasonOptions"]
