"""Column expressions: parsing of raw export text, rule classifiers, text cleaning.

Every function returns a ``Column`` built from Spark's built-in functions, so
it runs inside whole-stage code generation on the executors.
"""
