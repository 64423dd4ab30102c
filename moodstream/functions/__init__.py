"""Column functions: text cleaning, tokens, messages, names and stems.

Each function maps Columns to a Column and runs inside the JVM, except the
Porter stemmer, which is an Arrow-batched pandas UDF.
"""
