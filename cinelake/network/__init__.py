"""Network analysis of collaborations and the co-star graph."""
