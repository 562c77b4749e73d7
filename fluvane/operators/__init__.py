"""Domain-independent DataFrame operators designed to handle key skew."""
