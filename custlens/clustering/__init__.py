"""K-means on scaled RFM features, to check whether rule-based segments match natural clusters."""
