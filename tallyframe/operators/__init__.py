"""DataFrame-in, DataFrame-out operators, planned and optimised by Spark."""
