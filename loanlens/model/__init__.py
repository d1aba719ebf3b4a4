"""The loan default model: feature preparation, training, model selection and scoring."""
