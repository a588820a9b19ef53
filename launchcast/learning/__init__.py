"""Iterative model training: clustering, map embeddings, topic models, classifiers and hyperparameter tuning."""
