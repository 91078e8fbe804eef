"""Document scoring with a GRU language model trained on the corpus being scored.

``vocabulary`` counts words and encodes them as symbols, ``network`` models the symbol sequences,
and ``scoring`` trains the model on Spark and scores every document.
"""
