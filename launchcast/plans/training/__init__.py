"""Dataset splitting, training and hyperparameter tuning for the success models."""
