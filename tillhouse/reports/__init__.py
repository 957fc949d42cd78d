"""Reports and published tables for analysts."""
