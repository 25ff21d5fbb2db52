"""Entry points for scheduled jobs. Each takes its inputs and an output folder."""
