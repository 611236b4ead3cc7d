"""Fitting, storing, applying and explaining text transforms and classifiers."""
