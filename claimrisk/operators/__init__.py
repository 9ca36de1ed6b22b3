"""DataFrame → DataFrame operators: cleaning, features, models, metrics, explanations."""
