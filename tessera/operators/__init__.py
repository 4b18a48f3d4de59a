"""DataFrame -> DataFrame operators.  None of them collects data to the
driver; where a result must be ordered or ranked, only bounded results (a
top-k or a table of partition counts) are handled in one task."""
