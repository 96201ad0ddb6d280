"""Generic DataFrame operators for tables with features, a binary label and grouping keys."""
