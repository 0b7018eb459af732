"""Models trained on search and product data. Each can be saved to a workspace and used from there."""
