"""End-to-end plans: the five extracts, the export run and its state, reports."""
