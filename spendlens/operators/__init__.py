"""DataFrame -> DataFrame operators: attribution, finance, returns, budget, forecasts."""
