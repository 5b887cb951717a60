"""Monthly features, model training, evaluation and forecasts with MLlib."""
