"""Record linkage, pattern mining, sketches and ML models over the silver layer."""
