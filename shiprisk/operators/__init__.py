"""DataFrame-to-DataFrame operators: filters, profiles, sampling, features, models, metrics."""
