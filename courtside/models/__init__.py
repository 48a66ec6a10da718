"""Rating, forecasting and clustering models fitted to historical league data."""
