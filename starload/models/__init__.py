"""Scoring, segmentation and forecasting models. Each job trains only on past data and publishes its output."""
