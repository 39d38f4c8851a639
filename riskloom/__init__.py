"""Loan default risk on Spark: features, models, scoring and monitoring."""
