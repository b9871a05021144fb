"""Sources: the landing-zone tables, the listing, CSV batches and Parquet datasets."""
