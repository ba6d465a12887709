"""Operators that prepare text corpora for language-model training.

Each module holds one operator as a function of DataFrames with its own
parameters, and a thin job ``(spark, tables_dir) -> DataFrame`` that applies it
to a whole landed table.  Words are maximal runs of bytes other than the ASCII
white space characters (space and 0x09 to 0x0D).
"""
