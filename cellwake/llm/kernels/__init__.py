"""Array routines that tasks apply to one bounded chunk of rows at a time."""
