"""Predict approvals, denial reasons and missed deadlines with MLlib, and evaluate the predictions."""
