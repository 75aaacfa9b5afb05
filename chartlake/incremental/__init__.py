"""Tables that are updated incrementally from new loads instead of being fully rebuilt."""
