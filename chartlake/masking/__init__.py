"""Role-based column masking: policies, their bindings, masked views and audits."""
