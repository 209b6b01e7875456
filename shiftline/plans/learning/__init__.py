"""Machine learning models trained on trips and shifts."""
