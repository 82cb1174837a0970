"""Code that runs in Python workers: tokenizers, model interfaces and lightweight stub models."""
