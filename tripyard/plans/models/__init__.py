"""Models trained on warehouse data: clustering, region inference, forecasting and anomalies."""
