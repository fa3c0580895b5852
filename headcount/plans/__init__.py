"""Jobs over the stored tables: ``job(spark, tables_dir, **parameters) -> DataFrame``.

Each job reads the tables it needs from ``tables_dir`` (Parquet, one per table), composes the
operators and returns a lazy DataFrame; nothing is collected except the scalar defaults some
jobs derive from the data (the latest timestamp, the latest year).
"""
