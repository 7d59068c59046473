"""The questions, one function per question.

Every question is a function of DataFrames returning a DataFrame, plus a
``*_at(spark, folder)`` runner that reads the raw tables of a folder and calls
it. Where plain SQL can state the answer, a ``*_SQL`` constant beside the
function gives it for checking against an independent engine; the SQL reads
views named after the raw tables.
"""
