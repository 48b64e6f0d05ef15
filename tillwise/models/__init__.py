"""Segmentation, forecasting and recommendation models, and their evaluation."""
