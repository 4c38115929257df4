"""Machine learning jobs trained on historical stages, experiments and reviewer labels."""
