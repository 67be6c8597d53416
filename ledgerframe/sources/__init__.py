"""Reading and writing: stored tables, fact CSV files, failure logs and stored HTML pages."""
