"""Settlement, merchant and payment analytics built on the data models."""
