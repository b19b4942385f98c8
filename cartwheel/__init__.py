"""cartwheel: e-commerce warehouse, web-event and data-quality jobs on Spark.

Everything is a function from DataFrames to DataFrames; reads and writes sit at
the edges (``cartwheel.sources``), composed jobs live in ``cartwheel.plans`` and
streaming jobs in ``cartwheel.streaming``.
"""

__version__ = "0.1.0"
