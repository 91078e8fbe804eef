"""Regression analysis of online shop members' yearly spending."""
