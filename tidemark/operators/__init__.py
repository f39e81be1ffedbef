"""Generic change-data-capture operators, parameterised by key, sequence and payload columns."""
