"""Models trained on historical data: prediction, forecasting, clustering and anomaly detection."""
