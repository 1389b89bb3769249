"""DataFrame operators: cleaning, validation, rates, conversion, metrics."""
