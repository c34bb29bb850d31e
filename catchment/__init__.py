"""Spark-native analytics for river-catchment data.

The library turns per-basin attribute tables, daily weather deliveries and
weekly streamflow into quality-filtered weekly panels, look-back samples,
fitted regression and forecasting models, per-basin skill scores and
model explanations.  Every job is a composition of Spark DataFrame
operations; only small fitted state (moments, landmarks, categories, trees)
is ever brought to the driver.
"""

__all__ = ["columns", "session"]
