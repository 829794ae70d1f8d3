"""borelog: depth-indexed borehole measurements as Spark DataFrame jobs.

Subpackages:

* ``functions``  column expressions (validity, formulas, masking, LAS tokens, JSON codec, text)
* ``sources``    LAS text folders, the sample topic, the daily Parquet tables, JDBC
* ``operators``  DataFrame -> DataFrame building blocks (LAS parsing, enrichment, views,
                 statistics, curves, paging, audits)
* ``plans``      runnable jobs of ``(spark, data_dir)`` over a folder of Parquet tables
* ``streaming``  Structured Streaming jobs (topic consumer, depth tail, live view)
"""

from borelog.schema import CURVES, SENTINEL
