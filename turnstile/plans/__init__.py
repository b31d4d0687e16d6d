"""Named jobs. Each takes ``(spark, folder)``, scans the tables it needs from
``folder`` and returns the result as a lazy DataFrame.
"""
