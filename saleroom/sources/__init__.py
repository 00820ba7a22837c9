"""Data sources and sinks: tables, the store, landing directories and raw formats."""
