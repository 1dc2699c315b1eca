"""Dataset-agnostic DataFrame operators for preparing data and fitting, scoring and explaining models.

Data preparation
    ``sampling`` (splits and folds), ``features`` (fitted transforms), ``vocabulary`` (categories of any cardinality).
Training
    ``ridge`` (built on ``moments``); ``logistic``; ``regression_tree``, ``forest`` and ``boosting``, which share
    ``growth``. ``stages`` wraps any of them for a ``pyspark.ml`` pipeline, and ``tree_regressor`` fits a tree and its
    encoding on all folds at once.
Evaluation
    ``scoring`` by group, ``validation`` across folds, and ``estimators`` for any ``pyspark.ml`` model.
Global explanations
    ``permutation``, ``tree_statistics`` (impurity), ``dependence`` and ``ranking``.
Local explanations
    ``shapley`` dispatches to ``tree_shapley`` or ``coalitions``, and returns an ``explanation`` that
    ``attributions`` summarises and ``explanation_store`` keeps up to date. ``losses`` explains errors, and
    ``single_edits`` and ``counterfactuals`` find input changes that would flip a prediction.
Descriptive statistics
    ``summaries``, ``boxes`` and ``bands``. Like ``forest``, ``bands`` uses ``bootstrap`` for resampling.
"""
