"""Models trained on the tables. Each can be saved and reloaded to score without retraining."""
