"""Jobs that read inputs, run several operators and write their results."""
