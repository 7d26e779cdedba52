"""DataFrame-to-DataFrame operators of the forecasting study."""
