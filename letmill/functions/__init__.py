"""Column transforms for Dutch listing text. All are native Spark expressions that never raise on invalid input."""
