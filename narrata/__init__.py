"""narrata: text analytics over large tables of complaint narratives, on Spark.

The library cleans and annotates free text, builds TF-IDF features, discovers
topics with LDA, trains and compares classifiers, scores new text in batch and
as a stream, labels text with a caller's entailment model and generates
synthetic corpora with a caller's text model. Every step is a DataFrame job.
"""

__version__ = "0.1.0"
