"""Generic DataFrame operators, independent of the clinical data model."""
