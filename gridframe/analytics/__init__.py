"""Exploratory analytics on the raw data and the model, for use before solving."""
