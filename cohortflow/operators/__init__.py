"""Generic DataFrame operators that Spark does not provide, with no course-specific logic."""
