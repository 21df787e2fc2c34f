"""textmill: batch and streaming text-processing jobs expressed as Spark DataFrame plans.

The package turns tables of raw text lines (path, offset, value) into word counts, integer
totals, weather statistics, sorted reports, cleaned web access logs and item-based
recommendations. Every job is a lazy DataFrame plan, so Spark's optimizer chooses the
physical strategy and the same code runs on a laptop or a large cluster.

Layout:
    sources    reading line tables and text files; writing text lines and tables
    functions  column expressions: tokens, fixed-width fields, log fields, rating fields
    operators  DataFrame -> DataFrame building blocks
    plans      named end-to-end jobs taking (spark, data_dir)
    streaming  the same jobs over line tables read as a stream
"""

__version__ = "0.1.0"
