"""End-to-end jobs. Each job is a pure function of DataFrames plus a ``run_*`` entry point
that reads its inputs from a folder of Parquet tables."""
