"""School workbooks, stored as a single table of cells."""
