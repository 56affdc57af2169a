"""panelcast: leading-indicator screening and forecast backtesting on panel time series, on Spark.

The library turns raw hotel occupancy reports and web search-interest exports into a clean entity-by-date
panel, screens search signals for same-day and lagged correlation with occupancy, builds calendar and lag
features, and backtests Ridge and random-forest forecasts against naive rules with holdout and walk-forward
splits. Every step is a DataFrame-to-DataFrame function; the ``plans`` package chains them into jobs that
read the source tables from a folder and write their results as tables.
"""

__version__ = "0.1.0"
