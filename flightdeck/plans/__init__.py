"""Query plans: the ten reports and the wider flight-operations analytics,
each a function from input DataFrames to a lazy result DataFrame."""
