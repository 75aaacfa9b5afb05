"""The silver layer: flat patient, condition and entry tables derived from bundles."""
