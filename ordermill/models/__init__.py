"""Models trained on the fact table: prices, segmentation, risk, forecasts and recommendations."""
