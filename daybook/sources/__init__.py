"""Where rows come from and go to: Parquet tables, JDBC databases, the weather service."""
