"""Whole jobs: read a folder of raw tables, chain the operators, return or store results.

Every job function takes ``(spark, tables_dir)`` where ``tables_dir`` holds
one Parquet dataset per raw table (``kat_sale.parquet``, ``real_time.parquet``
and so on).
"""
