"""trainyard: model training and evaluation jobs on Spark DataFrames.

Readers for rating, dense-point and LIBSVM text; timestamp-digit and keyed
splits; N-step gradient descent, logistic regression and ALS training; linear
and factor-model scoring; exact and binned metrics; batch ingest with
quarantine; and streaming versions of the rating jobs.
"""

__version__ = "0.1.0"
