"""Per-user churn features, the labelled model frame and exploratory analysis."""
