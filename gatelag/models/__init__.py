"""Delay prediction: features, training, model selection and explanation."""
