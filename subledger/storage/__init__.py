"""Storage layer: versioned Parquet tables and the cluster's shared scratch directory."""
