"""Generic skew-safe DataFrame operators, independent of mapping sheets."""
