"""Training, cross-validating, tuning and explaining boosted and logistic models."""
