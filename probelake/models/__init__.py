"""Iterative, statistical and rule-based models: operator graphs, segmentation and forecasting."""
