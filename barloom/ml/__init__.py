"""Spark ML stages for the library's scalers and models, with validation utilities that work for any such stage.

The stages implement the ``Estimator``, ``Model`` and ``Evaluator`` interfaces of ``pyspark.ml`` and accept its vectors,
so they can be combined with MLlib stages in a ``Pipeline`` and saved and loaded with it. Most also accept ``groupCols``
to fit one model per symbol or fold in the same few passes over the data.

``chains`` combines a scaler with a model, ``splitters`` defines folds, ``metrics`` evaluates predictions, and
``validation`` orchestrates all three.
"""
