"""The late-repayment model: preparation, training, evaluation and explanation."""
