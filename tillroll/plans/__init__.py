"""Runnable jobs. Each public job takes ``(spark, data_dir)``, where ``data_dir`` holds the input
tables as Parquet (``invoice_lines``, ``line_files``, ``customer_accounts``, ``stock_catalog``),
and returns a lazy DataFrame. Jobs that store tables write under the session's checkpoint folder.
"""
