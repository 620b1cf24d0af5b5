"""Models trained on the collections and the change feed."""
