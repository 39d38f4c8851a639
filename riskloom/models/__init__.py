"""Learners, fitted models and model selection."""
