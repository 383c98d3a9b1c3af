"""Jobs that read inputs and write results. Each is safe to interrupt and rerun."""
