"""DataFrame -> DataFrame operators; they take column names and never name a table."""
