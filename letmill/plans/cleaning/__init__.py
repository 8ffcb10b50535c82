"""Jobs that parse text already extracted from pages into typed values and validate it."""
