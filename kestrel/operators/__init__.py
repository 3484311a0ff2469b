"""Generic DataFrame operators, one module per family."""
