"""Toxicity scoring with a positive-unlabeled (PU) classifier, which needs only toxic labels."""
