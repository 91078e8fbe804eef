"""Survival, travel class and fare prediction for ship passengers."""
