"""Domain-agnostic, skew-tolerant distributed DataFrame operators."""
