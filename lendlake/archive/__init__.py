"""Cold storage: old daily partitions of raw tables move to compressed Parquet and stay readable alongside hot data."""
