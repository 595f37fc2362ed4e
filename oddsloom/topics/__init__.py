"""Market tag analysis: co-occurrence, clustering, topic modeling and user interests."""
