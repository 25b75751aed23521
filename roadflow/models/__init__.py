"""Models trained on traffic history: forecasting, imputation, clustering and incident detection."""
