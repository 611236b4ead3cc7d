"""Entry points that run operators, write their outputs and report counts."""
