"""ML models. Feature engineering and training run in Spark; only parameters are collected."""
