"""Prediction, segmentation and forecasting models trained on the shop's historical data."""
