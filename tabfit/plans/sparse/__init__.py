"""Regularized regression and hyperparameter tuning on sparse examples stored as text."""
