"""Logistic regression on categorical features: encoding, rebalancing, fitting, scoring, evaluation."""
