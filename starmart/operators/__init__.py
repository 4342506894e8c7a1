"""Generic mart operators: they take column names as arguments and know no domain."""
