"""Jobs that read and write the layered tables, and one query function per
report that runs over a folder of landed Parquet tables."""
