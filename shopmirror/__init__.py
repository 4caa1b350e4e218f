"""Mirror a web shop's database into Parquet snapshots, keep them current and report on them."""

__version__ = "0.1.0"
