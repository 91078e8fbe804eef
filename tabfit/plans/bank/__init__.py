"""Subscription prediction on the bank marketing dataset."""
