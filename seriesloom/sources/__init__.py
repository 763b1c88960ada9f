"""Read exports and write results idempotently, so an interrupted job can be safely rerun."""
