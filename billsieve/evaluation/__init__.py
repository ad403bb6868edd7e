"""Model evaluation: classification counts, curves and financial impact."""
