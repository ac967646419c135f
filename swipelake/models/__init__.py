"""Scoring, segmentation and forecasting models trained on payment history."""
