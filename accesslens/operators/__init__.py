"""DataFrame operators: event preparation, scoring, profiles and the outlier model."""
