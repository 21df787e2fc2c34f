"""Named end-to-end jobs. Each takes (spark, data_dir) and returns a DataFrame.

``data_dir`` holds the line tables as ``<table>.parquet``. Jobs with required outputs also
take ``out_dir``; by default they write below the session's ``spark.checkpoint.dir``.
"""
