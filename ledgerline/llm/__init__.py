"""Operators that prepare documents for language-model training, built on Spark.

Each module holds one operator as plain functions of DataFrames; ``queries`` applies them
to a folder of tables. Work inside tasks runs on Arrow batches as numpy arrays; Spark
partitions, shuffles and stores everything that grows with the corpus.
"""
