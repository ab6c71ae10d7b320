"""Readers and writers: landed CSV, the raw layer, curated tables, JDBC and the catalog."""
