"""Regression of home listing prices on area-level features."""
