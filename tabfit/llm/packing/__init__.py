"""Pack tokenized documents into fixed-length training sequences.

``pieces`` tokenizes and splits the documents, ``genetic`` bin-packs a few thousand pieces with a
genetic algorithm, and ``islands`` distributes that search with Spark.
"""
