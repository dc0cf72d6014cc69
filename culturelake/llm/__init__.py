"""Operations for preparing training text at scale.

Every operator takes DataFrames and column names and returns a DataFrame; nothing
else in the library imports this subpackage.  Results that outlive a job are
written under the shared folder of ``spark.checkpoint.dir``.
"""
