"""End-to-end jobs: training, model tables, scoring, roll-ups, reports."""
