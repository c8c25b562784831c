"""Named jobs and reports over a folder of stored tables.

Every function here takes ``(spark, folder)``, reads the tables it needs from
``folder`` and returns a lazy DataFrame. Module-level ``*_SQL`` constants state
the same results in plain SQL over tables registered under their names; the
tests run them on an embedded SQL engine and compare.
"""
