"""Models trained on sales: forecasting, customer clustering, recommendations and risk scoring."""
