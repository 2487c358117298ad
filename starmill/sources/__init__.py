"""Readers and writers for operational tables, CSV files, the month-partitioned lake and JDBC databases."""
