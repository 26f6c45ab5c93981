"""Predictive reports trained and scored with Spark ML: returns, churn, segments, demand."""
