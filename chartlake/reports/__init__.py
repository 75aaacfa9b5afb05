"""The gold layer: report tables computed from the patient and condition models."""
