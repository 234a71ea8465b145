"""textsift: a Spark-native text and log-line triage service.

It parses labelled and raw lines, prepares Chinese text (width
normalisation, dictionary segmentation, stop-word removal), trains and
publishes a word-vector + multilayer-perceptron classifier with MLlib, scores
log lines into alert tables, and reports on corpora, logs and alerts.
"""

__version__ = "0.1.0"
