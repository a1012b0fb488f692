"""Row-level operators: filters, per-key picks, aggregates and the proximity join."""
