"""Statistical and machine-learning models, and their evaluation."""
