"""Schema-agnostic DataFrame operators with no shop-specific logic."""
