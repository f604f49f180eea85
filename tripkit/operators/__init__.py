"""Generic distributed operators that Spark lacks. They work on points and graphs and have no trip-specific logic."""
