"""Generic DataFrame operators, independent of the accident, holiday and shop domains."""
