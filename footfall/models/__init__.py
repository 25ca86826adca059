"""Models trained on event data: purchase propensity, user segmentation and traffic forecasting."""
