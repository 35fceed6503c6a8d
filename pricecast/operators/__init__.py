"""DataFrame-to-DataFrame steps of the forecasting jobs."""
