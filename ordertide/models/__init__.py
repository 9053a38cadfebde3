"""Models trained on order data. Training and inference run on Spark and are deterministic."""
