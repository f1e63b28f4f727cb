"""Commerce and marketing analytics jobs for PySpark.

``plans`` contains the batch jobs by business area, and ``streaming`` their incremental counterparts. Both are
built from ``operators`` (DataFrame to DataFrame) and ``functions`` (Column to Column), and
access storage only through ``sources``.
"""

__version__ = "0.1.0"
