"""Machine learning jobs on orders: fraud and anomaly scoring, customer clustering and volume forecasting."""
