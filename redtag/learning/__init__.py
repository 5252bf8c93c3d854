"""Feature preparation, MLlib classifiers, calibration and cross-validation."""
