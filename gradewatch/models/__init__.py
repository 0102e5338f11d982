"""Risk models: portable representation, training with MLlib, and scoring."""
