"""Writers for Parquet tables, relational tables, CSV staging files and text logs."""
