"""Machine learning models trained on loans and reviews."""
