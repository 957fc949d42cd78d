"""Sources and sinks: source tables, CSV extracts, the landing area and stored tables."""
