"""Fare, anomaly, demand and flow models trained on silver trips and gold aggregates."""
