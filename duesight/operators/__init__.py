"""Report operators: cohort, classification, per-loan features and assembly."""
