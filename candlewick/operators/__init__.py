"""DataFrame -> DataFrame operators: indicator profiles, aggregates, models, drift."""
